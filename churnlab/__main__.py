"""Command line: run a churnlab job on Spark.

    python -m churnlab build-matrix --preset linear --cohort C --members M \\
        --transactions T --user-logs U --output OUT [--as-of 2017-03-31]
    python -m churnlab normalise --matrix PATH --output OUT [--fit-output FIT] [--fit FIT]
    python -m churnlab lasso --matrix PATH --output OUT
    python -m churnlab forest --matrix PATH --output OUT
    python -m churnlab fit-models --tables DIR --output MODELS
    python -m churnlab score --tables DIR --output OUT [--models MODELS]

Under ``spark-submit`` the job runs with the submitted master and settings; run
directly, with those of Spark's own configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnlab import AS_OF


def _session() -> SparkSession:
    """The submitted session with its own master and settings; dates are in UTC."""
    spark = SparkSession.builder.appName("churnlab").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="churnlab")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build-matrix", help="build a feature matrix with its stage tables")
    b.add_argument("--preset", default="linear", choices=["linear", "forest", "wide", "compact", "scoring"])
    for name in ("cohort", "members", "transactions", "user-logs", "output"):
        b.add_argument(f"--{name}", required=True)
    b.add_argument("--as-of", default=AS_OF)
    b.add_argument("--keyed", action="store_true", help="export with the member key, as keyed_csv")

    n = sub.add_parser("normalise", help="normalise a saved matrix")
    n.add_argument("--matrix", required=True)
    n.add_argument("--output", required=True)
    n.add_argument("--fit", help="apply this saved fit instead of fitting")
    n.add_argument("--fit-output", help="save the fit here")
    n.add_argument("--drop-label", action="store_true")

    for name, text in (("lasso", "fit the cross-validated lasso"), ("forest", "fit the forest")):
        m = sub.add_parser(name, help=text)
        m.add_argument("--matrix", required=True)
        m.add_argument("--output", required=True)

    s = sub.add_parser("score", help="score the scoring cohort with the training fits")
    s.add_argument("--tables", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--models", help="score from the models saved here instead of fitting")

    f = sub.add_parser("fit-models", help="fit and save the normaliser, the lasso and the forest")
    f.add_argument("--tables", required=True)
    f.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "build-matrix":
        from churnlab.plans.build import build_matrix_job
        build_matrix_job(spark, args.cohort, args.members, args.transactions, args.user_logs,
                         args.output, args.as_of, args.preset, args.keyed)
    elif args.command == "normalise":
        from churnlab.plans.normalise import normalize_matrix_job
        normalize_matrix_job(spark, args.matrix, args.output, fit_path=args.fit,
                             fit_output=args.fit_output, drop_label=args.drop_label)
    elif args.command == "lasso":
        from churnlab.plans.lasso_jobs import lasso_job
        lasso_job(spark, args.matrix, args.output)
    elif args.command == "forest":
        from churnlab.plans.forest_jobs import forest_job
        forest_job(spark, args.matrix, args.output)
    elif args.command == "fit-models":
        from churnlab.plans.saved_models import save_models
        save_models(spark, args.tables, args.output.rstrip("/"))
    elif args.command == "score" and args.models:
        from churnlab.plans.saved_models import score_members_job
        score_members_job(spark, args.tables, args.models, args.output)
    elif args.command == "score":
        from churnlab.plans.lasso_jobs import score_submission_job
        score_submission_job(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
