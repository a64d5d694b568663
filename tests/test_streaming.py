"""Stream jobs fed in two parts, with a stop and restart between them."""

import os
import tempfile

import pyarrow.parquet as pq

from tablescope.plans import export, readings
from tablescope.streaming import export as export_stream
from tablescope.streaming import readings as readings_stream
from tablescope.streaming import uploads as upload_stream
from tablescope.streaming.readings import StreamPaths
from tablescope.streaming.runner import stream_table


def _split(source_folder, name, parts):
    """A folder holding the table as ``parts`` files that arrive in order."""
    table = pq.read_table(f"{source_folder}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        files.append(table.slice(i * step, step))
    pq.write_table(files[0], f"{folder}/{name}.parquet")
    return folder, files


def _feed_rest(folder, name, files):
    for i, part in enumerate(files[1:], start=1):
        pq.write_table(part, os.path.join(folder, f"{name}_{i:03d}.parquet"))


def test_readings_streams_survive_restart(spark, small):
    folder, files = _split(small, "readings", 3)
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    readings_stream.running_missing_counts(stream_table(spark, folder, "readings"), paths)
    readings_stream.running_duplicate_count(stream_table(spark, folder, "readings"), paths)
    readings_stream.running_hourly_shape(stream_table(spark, folder, "readings"), paths)
    _feed_rest(folder, "readings", files)
    for _ in range(2):
        readings_stream.running_missing_counts(stream_table(spark, folder, "readings", 1), paths)
        readings_stream.running_duplicate_count(stream_table(spark, folder, "readings", 1), paths)
        readings_stream.running_hourly_shape(stream_table(spark, folder, "readings", 1), paths)
    names = readings.readings(spark, small).columns
    got = sorted(map(tuple, readings_stream.missing_counts_result(spark, paths, names).collect()))
    assert got == sorted(map(tuple, readings.readings_missing_counts(spark, small).collect()))
    dup = readings_stream.duplicate_count_result(spark, paths).first()
    assert dup.asDict() == readings.readings_duplicate_count(spark, small).first().asDict()
    hourly = readings_stream.hourly_shape_result(spark, paths).collect()
    assert sum(r["rows"] for r in hourly) == sum(len(f) for f in files)
    assert sum(r["missing_temperature"] for r in hourly) == dict(
        (r["column_name"], r["missing"]) for r in readings.readings_missing_counts(spark, small).collect()
    )["temperature"]


def test_export_profile_stream_revises_labels(spark, small):
    folder, files = _split(small, "export_rows", 2)
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    names = export.export_rows(spark, small).columns
    export_stream.running_export_profile(stream_table(spark, folder, "export_rows"), paths)
    _feed_rest(folder, "export_rows", files)
    export_stream.running_export_profile(stream_table(spark, folder, "export_rows"), paths)
    got = export_stream.export_profile_result(spark, paths, names).first().asDict()
    want = export.profile_export(spark, small).first().asDict()
    assert got == want


def test_upload_estimates(spark, small):
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    upload_stream.running_upload_estimates(stream_table(spark, small, "upload_files"), paths)
    got = upload_stream.upload_estimates_result(spark, paths).first()
    table = pq.read_table(f"{small}/upload_files.parquet").to_pylist()
    assert got["uploads"] == len(table)
    files = len({r["file_id"] for r in table})
    names = len({r["filename"] for r in table if r["filename"] is not None})
    assert abs(got["distinct_files"] - files) <= 0.02 * files
    assert abs(got["distinct_filenames"] - names) <= 0.02 * names


def test_rerun_batch_is_read_once(spark):
    from tablescope.streaming.runner import all_epochs, latest_epoch, write_epoch

    out = tempfile.mkdtemp(prefix="stream-out-") + "/results"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_epoch(first, out, 0)
    write_epoch(first, out, 0)
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    write_epoch(second, out, 1)
    write_epoch(second, out, 1)
    assert sorted(map(tuple, all_epochs(spark, out).collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(map(tuple, latest_epoch(spark, out).collect())) == [(3, "c")]


def test_stream_profile_revises_a_label(spark):
    from tablescope.operators.profile import profile

    # Made-up lines: the first part makes "n" an int64 column, the second
    # part brings a text cell that turns it into object.
    folder = tempfile.mkdtemp(prefix="stream-src-")
    first = [("f1", "7", "1.5"), ("f1", "007", "1.50"), ("f2", "8", None)]
    second = [("f2", "x", "2.5"), ("f2", "7", "1.5")]
    schema = "source_file string, n string, fee string"
    names = ["source_file", "n", "fee"]

    def write(rows, name):
        import pyarrow as pa

        pq.write_table(pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)}), f"{folder}/{name}")

    write(first, "lines.parquet")
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-out-"))
    export_stream.running_export_profile(stream_table(spark, folder, "lines"), paths)
    early = export_stream.export_profile_result(spark, paths, names).first()
    assert early["data_types"]["n"] == "int64" and early["duplicates"] == 1
    write(second, "lines_001.parquet")
    export_stream.running_export_profile(stream_table(spark, folder, "lines"), paths)
    late = export_stream.export_profile_result(spark, paths, names).first().asDict()
    everything = spark.createDataFrame(first + second, schema)
    assert late == profile(everything, "all").first().asDict()
    assert late["data_types"]["n"] == "object" and late["duplicates"] == 0


def test_hourly_shape_matches_sql(spark, medium):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{medium}/readings.parquet')")
    want = sorted(con.execute(readings_stream.HOURLY_SHAPE_SQL).fetchall())
    got = readings_stream.stream_hourly_shape_readings(spark, medium).selectExpr(
        "CAST(unix_seconds(window_start) AS BIGINT)", "rows", "duplicates", "missing_temperature"
    )
    assert sorted(map(tuple, got.collect())) == want


def test_a_half_written_attempt_is_passed_over(spark, tmp_path):
    from tablescope.streaming.runner import all_epochs, epoch_path, write_epoch

    out = str(tmp_path / "results")
    write_epoch(spark.range(3), out, 0)
    for _ in range(5):  # attempts that wrote some rows and never completed
        spark.range(1).write.parquet(epoch_path(out, 0))
    assert all_epochs(spark, out).count() == 3


def test_a_table_stored_as_a_folder_streams_whole(spark, small, tmp_path):
    from tablescope.streaming.readings import stream_duplicate_count_readings

    spark.read.parquet(f"{small}/readings.parquet").repartition(3).write.parquet(str(tmp_path / "readings.parquet"))
    of_folder, of_file = (stream_duplicate_count_readings(spark, str(f)).collect() for f in (tmp_path, small))
    assert of_folder == of_file
