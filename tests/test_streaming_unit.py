from pyspark.sql import functions as F

from salesflow.constants import DATA_COLUMNS
from salesflow.streaming.ingest import (
    _unique_rows,
    order_stream,
    read_stream_output,
    small_files_read_evenly,
    start_folder_ingest,
    start_watermarked_dedup,
)


def test_hot_row_is_deduplicated_in_two_levels(spark, scratch):
    # Made-up order lines: one row repeated 3000 times over three files, plus unique rows.
    hot = ("1", "Lamp", "1", "9.99", "01/05/24 10:00", "1 Main St")
    for f in range(3):
        rows = [(f"f{f}.csv", i, *hot) for i in range(1000)]
        rows += [(f"f{f}.csv", 1000 + i, str(100 + 10 * f + i), "Cup", "2", "1.00", "02/05/24 11:00", None) for i in range(5)]
        spark.createDataFrame(rows, ["source_file", "line_no", *DATA_COLUMNS]).coalesce(1).write.parquet(
            f"{scratch}/in/{f}"
        )
    schema = spark.read.parquet(f"{scratch}/in/0").schema
    query = start_folder_ingest(
        spark, f"{scratch}/in", schema, f"{scratch}/out", f"{scratch}/ckpt",
        max_files_per_trigger=1, state_partitions=4,
    )
    query.awaitTermination()
    out = read_stream_output(spark, f"{scratch}/out")
    assert out.count() == 16
    assert out.where(F.col("product") == "Lamp").count() == 1
    operators = query.lastProgress["stateOperators"]
    assert len(operators) == 2


def test_state_lies_on_disk(spark, scratch):
    # Made-up order lines.
    rows = [("f.csv", i, str(i), "Cup", "2", "1.00", "02/05/24 11:00", "1 Main St") for i in range(20)]
    spark.createDataFrame(rows, ["source_file", "line_no", *DATA_COLUMNS]).coalesce(1).write.parquet(f"{scratch}/in/0")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = start_folder_ingest(
        spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in/0").schema, f"{scratch}/out", f"{scratch}/ckpt",
        state_partitions=2,
    )
    query.awaitTermination()
    assert read_stream_output(spark, f"{scratch}/out").count() == 20
    for operator in query.lastProgress["stateOperators"]:
        assert any(name.startswith("rocksdb") for name in operator["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_only_needed_columns_are_moved_to_find_unique_rows(spark):
    # Made-up order lines: two that differ in their address only, and a copy.
    rows = [("f.csv", i, "1", "Cup", "2", "1.00", "02/05/24 11:00", a) for i, a in enumerate(["1 Main St", "2 Main St", "2 Main St"])]
    unique = _unique_rows(spark.createDataFrame(rows, ["source_file", "line_no", *DATA_COLUMNS]), ["order_date"])
    assert [tuple(r) for r in unique.collect()] == [("02/05/24 11:00",)] * 2


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    folders = 10 * spark.sparkContext.defaultParallelism
    rows = spark.range(folders).withColumn("folder", F.col("id"))
    rows.write.partitionBy("folder").parquet(f"{scratch}/in")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    order_stream(spark, f"{scratch}/in", rows.drop("folder").schema)
    stages = [s for job in set(tracker.getJobIdsForGroup()) - before for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= spark.sparkContext.defaultParallelism for s in stages)


def test_a_running_stream_lists_many_folders_by_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    folders = max(40, 10 * cores)
    # Made-up order lines, one in each folder.
    rows = spark.range(folders).selectExpr(
        "id AS folder", "string(id) AS order_id", "'Cup' AS product", "'2' AS quantity_ordered",
        "'1.00' AS price_each", "'02/05/24 11:00' AS order_date", "string(null) AS purchase_address",
    )
    rows.write.partitionBy("folder").parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with small_files_read_evenly(spark):
        query = start_watermarked_dedup(
            spark, f"{scratch}/in", rows.drop("folder").schema, f"{scratch}/out", f"{scratch}/ckpt", state_partitions=2
        )
        query.awaitTermination()
    assert read_stream_output(spark, f"{scratch}/out").count() == folders
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 2 * cores for s in stages)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
