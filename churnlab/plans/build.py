"""Staged, restartable matrix builds.

A build writes each intermediate table as its own stage folder, then the
matrix from the stage outputs (which cuts lineage: the final joins read
Parquet, not the whole plan again), then the matrix CSV. Every write is a
committed attempt (``churnlab.sources.committed``): a stage counts as done
only when its attempt committed, a stopped run's partial output is never
read, and a restarted run resumes at the first stage without a commit. A
second run with everything committed writes nothing. When an input has changed,
only the stages made from it are written again; payment and usage totals are
stored, so that new files are added without reading the old ones.

Stage names of the training build: ``train``, ``mems``, ``trans_max_date``,
``trans_count``, ``trans_sum``, ``trans_last``, ``ulogs_max_date``,
``ulogs_count``, ``ulogs_sum``, ``model``; scoring builds name the cohort
stage ``base``, and the compact build adds ``model_mem`` and ``model_trans``
snapshots after the member and last-payment blocks.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import AS_OF
from churnlab.operators import aggregates, blocks, latest
from churnlab.plans import matrices
from churnlab.sources import committed, csvio, increments
from churnlab.sources.tables import ChurnTables, load_paths, state_of

INPUTS = ("cohort", "members", "transactions", "user_logs")

MEMBER_STAGE_COLUMNS = ("bd", "gen_male", "gen_female", "gen_unk", "reg_via_3", "reg_via_4",
                        "reg_via_7", "reg_via_9", "reg_via_13", "reg_via_unk", "regdate",
                        "days_since_reg", "months_since_reg")
LAST_STAGE_COLUMNS = ("transaction_date", "days_since_last_trans", "payment_method_id",
                      "payment_plan_days", "plan_list_price", "actual_amount_paid",
                      "is_auto_renew", "membership_expire_date", "is_cancel", "pmethod_41",
                      "pmethod_oth", "plan_days_30", "plan_days_oth", "texpdate", "days2texp")


class StagedBuild:
    """The stages of one matrix build below ``output_path``."""

    def __init__(self, spark: SparkSession, tables: ChurnTables, output_path: str,
                 preset: matrices.MatrixPreset = matrices.LINEAR, as_of: str = AS_OF):
        self.spark = spark
        self.tables = tables
        self.root = output_path.rstrip("/")
        self.preset = preset
        self.as_of = as_of
        self.cohort_stage = "train" if preset.cohort == "train_cohort" else "base"
        self._shared: dict[str, DataFrame] = {}
        self._committed: dict[str, str] | None = None
        self._lock = threading.RLock()

    # -- stage paths

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def committed_stages(self) -> dict[str, str]:
        """``{stage: committed folder}`` of the stages whose inputs are as they were, listed once per build."""
        if self._committed is None:
            since = self._input_records()
            self._committed = {stage: folder for stage, folder in
                               committed.committed_children(self.spark, self.root).items()
                               if folder.rsplit("/", 1)[-1] > max(since[i] for i in self.inputs_of(stage))}
        return self._committed

    def _input_records(self) -> dict[str, str]:
        """For each input table the name of the attempt that recorded its files, the preset and the
        reference date.

        Only what was written after it belongs to this build. Other inputs, or the same files
        with new contents, give a new record, so nothing made from the old ones is reused.
        """
        out = {}
        for name in INPUTS:
            now = f"{self.preset.name} {self.as_of} {state_of(getattr(self.tables, name))}"
            path = f"{self.root}/_inputs/{name}"
            last = committed.latest_committed(self.spark, path)
            if last is None or self.spark.read.text(last).first()[0] != now:
                last = committed.write(self.spark.createDataFrame([(now,)], "value string").coalesce(1), path, "text")
            out[name] = last.rsplit("/", 1)[-1]
        return out

    def inputs_of(self, stage: str) -> tuple[str, ...]:
        """The input tables that a stage is made from."""
        if stage.startswith(("trans_", "ulogs_")):
            return "cohort", "transactions" if stage.startswith("trans_") else "user_logs"
        return {self.cohort_stage: INPUTS[:1], "mems": INPUTS[:2], "model_mem": INPUTS[:2],
                "model_trans": INPUTS[:3]}.get(stage, INPUTS)

    def done(self, stage: str) -> bool:
        return stage in self.committed_stages()

    def read(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self.committed_stages()[stage])

    # -- stage contents

    def _cohort(self) -> DataFrame:
        return self.read(self.cohort_stage)

    def _label(self) -> list:
        return ["is_churn"] if "is_churn" in self.tables.cohort.columns else []

    def _members(self) -> DataFrame:
        exprs = blocks.member_expressions(self.as_of)
        extra = [c for c in ("gender", "registered_via") if c in self.preset.columns]
        members = self.tables.members.select(*blocks.MEMBER_COLUMNS)
        return self._cohort().join(members, "msno", "left").select(
            "msno", *self._label(), *[exprs[c].alias(c) for c in MEMBER_STAGE_COLUMNS + tuple(extra)])

    def _kept(self, name: str, reduce, merge) -> DataFrame:
        """A result over a payment or usage table that grows by files, brought up to date once per build."""
        with self._lock:
            if name not in self._shared:
                table = self.tables.user_logs if name == "usage" else self.tables.transactions
                self._shared[name] = increments.up_to_date(table, f"{self.root}/_kept/{name}", reduce, merge)
            return self._shared[name]

    def _labelled_cohort(self) -> DataFrame:
        cohort = self._cohort()
        return cohort if "is_churn" in cohort.columns else cohort.withColumn("is_churn", F.lit(None).cast("int"))

    def _transaction_summary(self) -> DataFrame:
        totals = self._kept("payments", aggregates.transaction_aggregates,
                            lambda parts: aggregates.merged(parts, "transaction_date"))
        cap = (aggregates.TRANSACTION_CAP_FOREST if self.preset in (matrices.FOREST, matrices.WIDE)
               else aggregates.TRANSACTION_CAP)
        return aggregates.with_transactions(self._labelled_cohort(), totals, self.as_of, cap)

    def _usage_summary(self) -> DataFrame:
        totals = self._kept("usage", aggregates.usage_aggregates, lambda parts: aggregates.merged(parts, "date"))
        return aggregates.with_usage(self._labelled_cohort(), totals, self.as_of)

    def _tx(self, *cols) -> DataFrame:
        return self._transaction_summary().select("msno", *self._label(), *cols)

    def _ul(self, *cols) -> DataFrame:
        return self._usage_summary().select("msno", *cols)

    def _last(self) -> DataFrame:
        exprs = blocks.payment_expressions(self.as_of)
        # The last-day rows of old and new payments together hold those of all.
        latest_day = self._kept("last_payments", latest.latest_rows, latest.latest_rows)
        rows = blocks.join_last_day_payments(self._cohort(), latest_day, self.preset.one_row_per_member)
        return rows.select(
            "msno", *self._label(), *[exprs[c].alias(c) for c in LAST_STAGE_COLUMNS])

    def _model(self) -> DataFrame:
        last = self.read("trans_last")
        mems = self.read("mems").drop("is_churn")
        counts = self.read("ulogs_count").select("msno", "lcount")
        sums = self.read("ulogs_sum")
        base = last.join(mems, "msno", "left").join(counts, "msno", "left").join(sums, "msno", "left")
        return base.select(*self.preset.columns)

    def _snapshot_members(self) -> DataFrame:
        return self.read("mems").select("msno", "bd")

    def _snapshot_payments(self) -> DataFrame:
        return (self.read("model_mem").join(self.read("trans_last"), "msno", "left")
                .select("msno", "bd", "days_since_last_trans", "payment_plan_days",
                        "actual_amount_paid"))

    def stages(self) -> list[tuple[str, Callable[[], DataFrame]]]:
        out = [
            (self.cohort_stage, lambda: self.tables.cohort),
            ("mems", self._members),
            ("trans_max_date", lambda: self._tx("transaction_date", "last_tdate",
                                                "days_since_last_trans")),
            ("trans_count", lambda: self._tx("trans_count", "tcount", "has_trans")),
            ("trans_sum", lambda: self._tx("actual_amount_paid", "is_cancel")),
            ("trans_last", self._last),
            ("ulogs_max_date", lambda: self._ul("date", "last_udate", "days_since_last_log")),
            ("ulogs_count", lambda: self._ul("ulogs_count", "lcount")),
            ("ulogs_sum", lambda: self._ul(*aggregates.USAGE_SUM_COLUMNS)),
            ("model", self._model),
        ]
        if self.preset is matrices.COMPACT:
            out.insert(2, ("model_mem", self._snapshot_members))
            out.insert(7, ("model_trans", self._snapshot_payments))
        return out

    def requires(self, stage: str) -> tuple[str, ...]:
        """Stages whose committed output ``stage`` reads."""
        if stage == self.cohort_stage:
            return ()
        if stage == "model":
            return ("trans_last", "mems", "ulogs_count", "ulogs_sum")
        if stage == "model_mem":
            return ("mems",)
        if stage == "model_trans":
            return ("model_mem", "trans_last")
        return (self.cohort_stage,)

    # -- running

    def _write(self, name: str, make: Callable[[], DataFrame]) -> None:
        folder = committed.write(make(), self.path(name))
        with self._lock:
            self.committed_stages()[name] = folder

    def run(self, until: str | None = None, parallel: int = 4) -> list[str]:
        """Write every stage without a commit; returns the stages written by
        this run.

        Stages whose inputs are committed run together (``parallel`` Spark
        jobs at once), so independent blocks share the cluster. With
        ``until``, stages run one by one in order and stop after that stage.
        """
        written: list[str] = []
        stages = self.stages()
        try:
            if until is not None:
                for name, make in stages:
                    if not self.done(name):
                        self._write(name, make)
                        written.append(name)
                    if name == until:
                        break
                return written
            pending = {name: make for name, make in stages if not self.done(name)}
            with ThreadPoolExecutor(max_workers=parallel) as pool:
                while pending:
                    ready = [n for n in pending if all(self.done(r) for r in self.requires(n))]
                    if not ready:
                        raise RuntimeError(f"stages {sorted(pending)} wait on missing inputs")
                    list(pool.map(lambda n: self._write(n, pending[n]), ready))
                    for n in ready:
                        written.append(n)
                        del pending[n]
            return written
        finally:
            self._shared.clear()

    def matrix(self) -> DataFrame:
        return self.read("model")

    def row_counts(self) -> DataFrame:
        """(stage, row_count) of every committed stage, read back."""
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("stage"), "row_count")
                 for name, _ in self.stages() if self.done(name)]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def export_matrix(build: StagedBuild, drop=("msno",), label_first: bool = True,
                  name: str = "matrix_csv") -> str:
    """Write the built matrix as CSV below ``<root>/<name>`` once; an export
    made after the matrix is not written again."""
    target, note = f"{build.root}/{name}", f"{build.root}/_exports/{name}"
    model = build.committed_stages()["model"]
    last = committed.latest_committed(build.spark, note)
    if last and build.spark.read.text(last).first()[0] == model:
        return target
    m = build.matrix()
    cols = [c for c in m.columns if c not in drop]
    if label_first:
        lead = [c for c in ("msno", "is_churn") if c in cols]
        cols = lead + [c for c in cols if c not in lead]
    csvio.write_csv(m.select(*cols), target)
    committed.write(build.spark.createDataFrame([(model,)], "value string").coalesce(1), note, "text")
    return target


def build_matrix_job(spark: SparkSession, cohort_path: str, members_path: str,
                     transactions_path: str, user_logs_path: str, output_path: str,
                     as_of: str = AS_OF, preset: str = "linear",
                     keyed: bool = False) -> DataFrame:
    """Entry point: read the four raw tables with declared types, write each
    stage table and the matrix CSV below ``output_path``, return the matrix.

    The linear export has no key (label first); the others keep ``msno``
    first, as their consumers need it. With ``keyed`` the linear matrix is exported as
    ``keyed_csv`` with its key, so that a lasso fit can keep a member's rows in one fold.
    """
    p = matrices.PRESETS[preset]
    tables = load_paths(spark, cohort_path, members_path, transactions_path, user_logs_path)
    build = StagedBuild(spark, tables, output_path, p, as_of)
    build.run()
    if keyed:
        export_matrix(build, drop=(), name="keyed_csv")
    else:
        export_matrix(build, drop=("msno",) if preset == "linear" else ())
    return build.matrix()
