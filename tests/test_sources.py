"""CSV scans and sinks, committed writes, restartable builds and streams,
on small rows built here (the odd values are made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.plans import build, matrices
from churnlab.sources import committed, csvio, schemas
from churnlab.sources.tables import ChurnTables, load_tables, read_table, typed
from churnlab.streaming import payments, usage
from compare import assert_matches_sql


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_scan_binds_by_name_and_maps_markers(spark, tmp_dir):
    # Made-up export: columns out of order, an extra column, quoted text with
    # blanks and an embedded quote, NA / NaN / empty markers, 28.0 integers.
    _write_text(f"{tmp_dir}/m/part-0.csv", "\n".join([
        'gender,extra,registration_init_time,msno,bd,registered_via,city',
        '" female",x,20170101,"a",28.0,7,1',
        '"",y,NA,"b",NaN,,2',
        ',z,20161301.0,"c, with comma",-3,13,NA',
        '"say ""hi""  ",w,2017031,"d",1051,9,1',
    ]) + "\n")
    got = csvio.read_csv(spark, f"{tmp_dir}/m", schemas.MEMBERS).collect()
    rows = {r["msno"]: tuple(r) for r in got}
    assert rows["a"] == ("a", 1, 28, " female", 7, 20170101)
    assert rows["b"] == ("b", 2, None, "", None, None)
    assert rows["c, with comma"] == ("c, with comma", None, -3, None, 13, 20161301)
    assert rows["d"] == ("d", 1, 1051, 'say "hi"  ', 9, 2017031)


def test_csv_text_in_quotes_is_kept_exactly(spark, tmp_dir):
    # Made-up notes: quoted markers, line breaks, doubled quotes next to commas.
    notes = ["NA", "NaN", "", "two\nlines", "a\r\n\r\nb\n", 'x,"",y', '""', ',"', "\u2028 é🙂", "z" * 20_000, '"' * 3000]
    rows = "".join(f'{i},"{n.replace(chr(34), chr(34) * 2)}",{i}.0\r\n' for i, n in enumerate(notes))
    _write_text(f"{tmp_dir}/n/part-0.csv", "bd,msno,city\r\n" + rows + "97,NA,1\r\n98,,1\r\n99,NaN,NA\r\n")
    _write_text(f"{tmp_dir}/n/part-1.csv", "bd,msno,city\n100,\"one line\",7\n")
    schema = "msno string, bd int, city int"
    exact = {i: (n, i) for i, n in enumerate(notes)} | {97: (None, 1), 98: (None, 1), 99: (None, None), 100: ("one line", 7)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # records reach over several blocks
    try:
        got = csvio.read_csv(spark, f"{tmp_dir}/n", T.StructType.fromDDL(schema)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(exact) and {r["bd"]: (r["msno"], r["city"]) for r in got} == exact


def test_exports_are_plain_files_of_the_last_write(spark, tmp_dir):
    path = f"{tmp_dir}/export"
    for n in (50, 7):
        csvio.write_csv(spark.range(n).repartition(3), path)
        assert sorted(int(r["id"]) for r in spark.read.option("header", "true").csv(path).collect()) == list(range(n))
    assert os.path.exists(f"{path}/_SUCCESS")


def test_matrix_scan_drops_only_an_unnamed_index(spark, tmp_dir):
    _write_text(f"{tmp_dir}/with/part-0.csv", ",msno,bd\n0,a,30.0\n1,b,\n")
    _write_text(f"{tmp_dir}/without/part-0.csv", "msno,bd\na,30.0\n")
    with_index = csvio.read_matrix_csv(spark, f"{tmp_dir}/with")
    assert with_index.columns == ["msno", "bd"]
    assert sorted([tuple(r) for r in with_index.collect()], key=str) == [("a", 30), ("b", None)]
    assert csvio.read_matrix_csv(spark, f"{tmp_dir}/without").columns == ["msno", "bd"]


def test_csv_sink_round_trip_and_rewrite_replaces(spark, tmp_dir, sf_small):
    m = matrices.train_matrix_linear(spark, sf_small)
    path = f"{tmp_dir}/out"
    csvio.write_csv(m.limit(5), path)
    csvio.write_csv(m, path)
    back = csvio.read_csv(spark, path, schemas.LINEAR_MATRIX)
    assert back.count() == m.count()
    assert back.exceptAll(m).count() == 0 and m.exceptAll(back).count() == 0


def test_single_file_sink_writes_one_file(spark, tmp_dir, sf_small):
    m = matrices.score_matrix_wide(spark, sf_small).repartition(5)
    folder = csvio.write_csv(m, f"{tmp_dir}/one", single_file=True)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(schemas.WIDE_MATRIX.fieldNames())


def test_uncommitted_attempts_are_never_read(spark, tmp_dir):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    committed.write(df, f"{tmp_dir}/t")
    spark.createDataFrame([(9,)], "x int").write.parquet(committed.new_attempt(f"{tmp_dir}/t"))
    assert sorted(r["x"] for r in committed.read(spark, f"{tmp_dir}/t").collect()) == [1, 2]


def test_stopped_build_resumes_and_matches_one_run(spark, tmp_dir, sf_small):
    tables = ChurnTables(*(read_table(spark, sf_small, t) for t in
                           ("train_cohort", "members", "transactions", "user_logs")))
    first = build.StagedBuild(spark, tables, f"{tmp_dir}/b")
    assert first.run(until="trans_count") == ["train", "mems", "trans_max_date", "trans_count"]
    second = build.StagedBuild(spark, tables, f"{tmp_dir}/b")
    written = second.run()
    assert "train" not in written and "model" in written
    assert build.StagedBuild(spark, tables, f"{tmp_dir}/b").run() == []
    later = build.StagedBuild(spark, tables, f"{tmp_dir}/b", as_of="2017-04-30")
    assert "model" in later.run() and "train" in later.committed_stages()
    assert_matches_sql(second.matrix(), matrices.TRAIN_MATRIX_LINEAR_SQL, sf_small)


def test_a_new_day_of_logs_is_added_to_stored_totals(spark, tmp_dir, sf_small):
    tables_dir = f"{tmp_dir}/tables"
    for name in ("train_cohort", "members", "transactions"):
        read_table(spark, sf_small, name).write.parquet(f"{tables_dir}/{name}.parquet")
    logs, path = read_table(spark, sf_small, "user_logs"), f"{tables_dir}/user_logs.parquet"
    logs.where("date < 20170320 or date is null").coalesce(2).write.parquet(path)
    build.StagedBuild(spark, load_tables(spark, tables_dir), f"{tmp_dir}/b").run()
    # Old files become unreadable but look unchanged, so any attempt to read them again fails.
    old, kept = [f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet")], {}
    for f in old:
        with open(f, "rb") as fh:
            kept[f] = fh.read()
        times = os.stat(f)
        with open(f, "r+b") as fh:
            fh.write(b"x" * times.st_size)
        os.utime(f, ns=(times.st_atime_ns, times.st_mtime_ns))
    logs.where("date >= 20170320").coalesce(1).write.mode("append").parquet(path)
    spark.catalog.clearCache()
    same = [read_table(spark, tables_dir, t) for t in ("train_cohort", "members", "transactions")]
    days = typed(spark.read.schema(schemas.USER_LOGS).parquet(path), schemas.USER_LOGS)
    second = build.StagedBuild(spark, ChurnTables(*same, days), f"{tmp_dir}/b")
    assert set(second.run()) == {"ulogs_max_date", "ulogs_count", "ulogs_sum", "model"}
    assert_matches_sql(second.matrix(), matrices.TRAIN_MATRIX_LINEAR_SQL, sf_small)
    # An old file with other contents is read again, with all the rest.
    for f, content in kept.items():
        with open(f, "wb") as fh:
            fh.write(content)
    third = build.StagedBuild(spark, load_tables(spark, tables_dir), f"{tmp_dir}/b")
    assert "ulogs_sum" in third.run() and "mems" not in third.run()
    assert_matches_sql(third.matrix(), matrices.TRAIN_MATRIX_LINEAR_SQL, sf_small)


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_usage_stream_counts_late_rows_once_across_a_restart(spark, tmp_dir):
    schema = schemas.USER_LOGS
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _arrive(spark, [("m", 20170305, 1, 0, 0, 1, 0, 2, 10.0),
                    ("m", 20170306, 0, 1, 0, 0, 0, 1, float("nan"))], schema, f"{src}/c0")
    usage.run_usage_stream(spark, f"{src}/*", out, ckpt)
    # A late row for an earlier day, and a row with a missing date.
    _arrive(spark, [("m", 20170301, 2, 0, 0, 0, 0, 3, 5.0),
                    ("n", None, 1, 1, 1, 1, 1, 1, None)], schema, f"{src}/c1")
    usage.run_usage_stream(spark, f"{src}/*", out, ckpt)
    usage.run_usage_stream(spark, f"{src}/*", out, ckpt)
    got = {r["msno"]: r for r in usage.current_usage(spark, out).collect()}
    assert (got["m"]["date"], got["m"]["ulogs_count"], got["m"]["lcount"]) == (20170306, 3, 3)
    assert (got["m"]["num_25"], got["m"]["num_unq"], got["m"]["total_secs"]) == (3, 6, 15.0)
    assert (got["n"]["date"], got["n"]["ulogs_count"], got["n"]["total_secs"]) == (None, 0, None)


def test_payment_stream_keeps_latest_day_rows(spark, tmp_dir):
    schema = schemas.TRANSACTIONS
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    row = ("m", 41, 30, 149, 149, 1, 20170310, 20170409, 0)
    _arrive(spark, [row, row, ("k", 41, 30, 99, 99, 1, None, 20170409, 0)], schema, f"{src}/c0")
    payments.run_payment_stream(spark, f"{src}/*", out, ckpt)
    _arrive(spark, [("m", 38, 30, 99, 0, 1, 20170301, 20170331, 0),
                    ("m", 40, 7, 10, 10, 0, 20170310, 20170317, 1),
                    ("k", 41, 30, 99, 99, 1, None, 20170501, 0)], schema, f"{src}/c1")
    payments.run_payment_stream(spark, f"{src}/*", out, ckpt)
    got = sorted((tuple(r) for r in payments.current_payments(spark, out).collect()), key=str)
    assert got == sorted([row, row, ("m", 40, 7, 10, 10, 0, 20170310, 20170317, 1),
                          ("k", 41, 30, 99, 99, 1, None, 20170409, 0),
                          ("k", 41, 30, 99, 99, 1, None, 20170501, 0)], key=str)


def test_invalid_dates_are_the_reference_date(spark):
    from churnlab.functions import dates

    df = spark.createDataFrame([(v,) for v in [20160229, 10101, 20170231, 2017031, 0, -20170331,
                                               120170331, None, 19000229, 20000229]], "v int")
    got = [r["d"].isoformat() for r in df.select(dates.decode_yyyymmdd("v").alias("d")).collect()]
    assert got == ["2016-02-29", "0001-01-01"] + ["2017-03-31"] * 7 + ["2000-02-29"]


def test_months_round_toward_minus_infinity(spark):
    from churnlab.functions import dates

    df = spark.createDataFrame([(29,), (30,), (-1,), (-31,), (None,)], "back int").select(
        F.date_sub(F.lit("2017-03-31").cast("date"), F.col("back")).alias("d"))
    got = [r["m"] for r in df.select(dates.months_since("d").alias("m")).collect()]
    assert got == [0, 1, -1, -2, -1]
