"""Structured Streaming jobs: scoring requests as they arrive, the prediction log, live panels.

Each job reads its table folder as a file stream, keeps a checkpoint, and writes to a sink
that a restart resumes without loss or duplicates:

* scoring and the prediction log drop redelivered copies with watermarked de-duplication
  (copies are identical, so they share ``received_ts``) and append to Parquet sinks, which
  commit each micro-batch exactly once through the checkpoint;
* live panels count requests per five seconds in update mode; every micro-batch appends the
  counts it changed, tagged with its batch id. Readers keep the latest version of each and merge
  them into sliding windows. A restarted batch re-appends under the same id, which changes nothing.

The production model is read once when a query starts and compiled into an expression.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.operators import requests as R
from tabscore.operators.linear_model import probability_expr
from tabscore.plans.scoring import ServingModel, response_columns, serving_model
from tabscore.sources.tables import output_root
from tabscore.spec import FEATURE_ORDER

# Requests arrive up to six hours late; the de-duplication state outlives that with margin.
LOG_WATERMARK = "6 hours"
# Size of the files that one micro-batch reads, about.
BATCH_BYTES = 256 << 20
# Latency bucket bounds in seconds of the live p95 panel (+Inf after the last).
PANEL_BOUNDS = (0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0,
                7.5, 10.0, 30.0, 60.0)
# Seconds between the ends of live panel windows, their length, and the span that running totals cover.
PANE, WINDOW, DAY = 5, 300, 86_400


def _out(spark: SparkSession, out_dir: str | None, folder: str = "") -> str:
    """Output folder; by default one per source folder, so each source keeps its own checkpoints."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/tabscore/streams/{tag}"


def file_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder read as a stream with the schema of what is there now.

    A micro-batch takes files up to BATCH_BYTES, or one larger file. Each batch has a fixed cost and looks
    at what others have written, so their number must follow the data, not the number of files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if "*" not in path and _is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for files of that name.
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def scored_requests(stream: DataFrame, model: ServingModel) -> DataFrame:
    """Requests decoded, validated and scored, with received_ts and parsed inputs."""
    checked = R.with_rules(R.decoded(stream, ["request_id", "received_ts"]))
    kept = ["request_id", "received_ts", *FEATURE_ORDER]
    valid = (F.size("failures") == 0).alias("valid")
    if model.terms is None:
        return checked.select(*kept, *response_columns(None, valid, model.model_used))
    # The answers use the probability many times, so it is worked out first.
    scored = checked.select(*kept, valid, probability_expr(model.terms).alias("score"))
    return scored.select(*kept, *response_columns(F.col("score"), F.col("valid"), model.model_used))


def append_once(spark: SparkSession, scored: DataFrame, sink: str, checkpoint: str, keep: Column | None = None) -> DataFrame:
    """Write each available request that passes ``keep`` to ``sink`` once, however late it comes, and read the table.

    A batch drops its own copies and those that other batches have written at the same moments:
    copies of a request share ``received_ts``, so a batch looks only at the days and, within them,
    the times that it has rows of. It has a folder of its own, which a replay after a failure overwrites.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in scored.schema)}, batch bigint, day date"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept before the filter: pushed below it, the filter would decode and score every request again.
        batch.persist()
        rows = (batch if keep is None else batch.where(keep)).dropDuplicates(["request_id"]).withColumn("day", F.to_date("received_ts"))
        if batch_id:
            span = rows.groupBy("day").agg(F.min("received_ts").alias("first"), F.max("received_ts").alias("last")).collect()
            seen = [(F.col("day") == r["day"]) & F.col("received_ts").between(r["first"], r["last"]) for r in span if r["day"] is not None]
            written = batch.sparkSession.read.schema(schema).parquet(sink)
            others = written.where((F.col("batch") != batch_id) & reduce(or_, seen, F.col("day").isNull()))
            rows = rows.join(others.select("request_id"), "request_id", "left_anti")
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/batch={batch_id}")
        batch.unpersist()

    query = (scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(sink).drop("batch", "day")


def score_request_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                         source: str | None = None, restarts: int = 1) -> DataFrame:
    """Score the request table as a stream into an append-only table, restarting from its checkpoint."""
    out = _out(spark, out_dir, folder)
    src = source or f"{folder}/score_requests.parquet"
    for _ in range(restarts + 1):
        model = serving_model(spark, folder)  # read once per query start
        scored = scored_requests(file_stream(spark, src), model)
        written = append_once(
            spark, scored.select("request_id", "received_ts", "status", "prediction", "label", "probability", "model_used"),
            f"{out}/responses", f"{out}/_checkpoints/responses")
    return written.drop("received_ts")


def prediction_log(spark: SparkSession, folder: str, out_dir: str | None = None,
                   source: str | None = None, restarts: int = 1) -> DataFrame:
    """Append a log row for every request scored 200, read as a stream, restart-safe."""
    out = _out(spark, out_dir, folder)
    src = source or f"{folder}/score_requests.parquet"
    for _ in range(restarts + 1):
        model = serving_model(spark, folder)
        scored = scored_requests(file_stream(spark, src), model)
        written = append_once(spark, scored.select("request_id", "received_ts", *FEATURE_ORDER, "prediction", "probability"),
                              f"{out}/predictions", f"{out}/_checkpoints/predictions", keep=F.col("prediction").isNotNull())
    return written


def _p95(total: Column, counts: list[Column]) -> Column:
    """p95 from cumulative counts at PANEL_BOUNDS and the latency total; 60 in the +Inf bucket."""
    rank = total * 0.95
    bounds = (0.0,) + PANEL_BOUNDS
    prevs = [F.lit(0)] + counts
    expr = F.lit(PANEL_BOUNDS[-1])
    for i in reversed(range(1, len(bounds))):
        lo, hi = bounds[i - 1], bounds[i]
        prev, cur = prevs[i - 1], prevs[i]
        val = F.when(cur == prev, F.lit(hi)).otherwise(F.lit(lo) + F.lit(hi - lo) * (rank - prev) / (cur - prev))
        expr = F.when(cur >= rank, val).otherwise(expr)
    return F.when(total > 0, expr)


def panel_panes(stream: DataFrame) -> DataFrame:
    """Request counts of each five seconds (end - 5 s, end] and handler: one state row for each."""
    uniq = stream.withWatermark("ts", LOG_WATERMARK).dropDuplicates(["req_id", "ts"])
    # Spark windows are [start, end); starting them one microsecond later makes them (start, end]. The window
    # must be on ts itself, or it loses the watermark and its state is kept for ever.
    lat = F.col("latency_s")
    agg = uniq.groupBy(F.window("ts", "5 seconds", "5 seconds", "1 microsecond").alias("w"), "handler").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((F.col("status") >= 500) & (F.col("status") <= 599)).alias("errors"),
        F.count(lat).alias("n_lat"),
        *[F.count_if(lat <= b).alias(f"c{i}") for i, b in enumerate(PANEL_BOUNDS)])
    return agg.select((F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("pane_end"), *agg.columns[1:])


def panel_windows(panes: DataFrame) -> DataFrame:
    """Sliding five-minute windows ending every 5 s, covering (end - 5 min, end], per handler, merged from panes.

    A pane enters the windows at its end and leaves them five minutes later. Running totals of what enters and
    leaves are the windows' counts, which hold until the next change. They start anew every day, with the panes
    that are still in the windows then.
    """
    sums = [c for c in panes.columns if c not in ("pane_end", "handler")]
    end = F.unix_seconds("pane_end")
    day = F.explode(F.sequence(F.floor(end / DAY), F.floor((end + WINDOW - PANE) / DAY)))
    dealt = panes.select("handler", *sums, end.alias("end"), day.alias("day"))
    change = F.explode(F.array(F.struct(F.greatest("end", F.col("day") * DAY).alias("at"), F.lit(1).alias("sign")),
                               F.struct((F.col("end") + WINDOW).alias("at"), F.lit(-1).alias("sign"))))
    changes = dealt.withColumn("change", change).where(F.col("change.at") < (F.col("day") + 1) * DAY).select(
        "handler", "day", "change.at", *[(F.col(c) * F.col("change.sign")).alias(c) for c in sums])
    # A handler has two changes for each pane of a day, at most. Changes at the same time count together.
    w = Window.partitionBy("handler", "day").orderBy("at")
    merged = changes.select("handler", "at", F.lead("at").over(w).alias("next"), "day", *[F.sum(c).over(w).alias(c) for c in sums])
    until = F.coalesce("next", (F.col("day") + 1) * DAY)
    counts = [F.col(f"c{i}") for i in range(len(PANEL_BOUNDS))]
    held = merged.where((F.col("requests") > 0) & (until > F.col("at"))).select(
        "handler", "at", until.alias("until"), "requests", (F.col("requests") / 300.0).alias("request_rate"),
        (F.col("errors") / 300.0).alias("error_rate"), _p95(F.col("n_lat"), counts).alias("p95_latency"))
    return held.withColumn("end", F.explode(F.sequence("at", F.col("until") - PANE, F.lit(PANE)))).select(
        F.timestamp_seconds("end").alias("window_end"), "handler", "requests", "request_rate", "error_rate", "p95_latency")


def latest_versions(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last written version of each key from an append-only change table."""
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return changes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_batch")


def monitor_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                   source: str | None = None, restarts: int = 1) -> DataFrame:
    """Live request-rate, error-rate and p95 panels from the HTTP log, checkpointed and restartable."""
    out = _out(spark, out_dir, folder)
    src = source or f"{folder}/http_requests.parquet"
    changes = f"{out}/monitor_pane_changes"

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(changes)

    for _ in range(restarts + 1):
        q = (panel_panes(file_stream(spark, src)).writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/_checkpoints/monitor_panes")
             .foreachBatch(append_changes).trigger(availableNow=True).start())
        q.awaitTermination()
    return panel_windows(latest_versions(spark.read.parquet(changes), ["pane_end", "handler"]))
