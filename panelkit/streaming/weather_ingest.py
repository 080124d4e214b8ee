"""Incremental weather ingest with Structured Streaming.

Responses are read as a file stream in arrival order. Each micro-batch
(``foreachBatch``):

1. writes its unusable fetches, with the reason, to a quarantine folder keyed
   by the batch id;
2. reduces its usable fetches to one candidate per region (the greatest
   ``requested_at``, a partial aggregate);
3. merges the candidates into the state: a region's rows are replaced only when the
   candidate was *requested* later than the fetch held, so a late-arriving older
   response never overwrites a newer one;
4. writes the buckets that its regions fall into to a new version folder, named by the
   batch id and a unique attempt suffix, and last an index that says which version
   holds each bucket. Buckets without new responses stay where they are.

Every write of batch ``b`` depends only on the batch's rows and the last
version committed before ``b``. A batch replayed after a failure writes a new
attempt folder with the same content; readers take one committed attempt per
batch, so nothing is ever overwritten or deleted. The stream's checkpoint makes
sure each input file belongs to exactly one batch: no loss and no double
counting across stops and restarts.

The state holds one row per region (its latest usable fetch, without payload)
and the flattened records of those fetches.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import weather as ws
from panelkit.sources.schemas import WEATHER_RESPONSES

OBSERVATION_COLUMNS = ("FIPS", "fetched_at", "year", "datatype", "station", "value")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class WeatherIngest:
    """A restartable stream keeping each region's latest usable weather fetch.

    ``root`` is a folder on shared storage; it holds the stream checkpoint, the
    versioned state and the quarantine. Reusing the same ``root`` resumes. ``buckets`` is the
    number of parts that regions are dealt to; it must stay the same for one ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "FIPS", buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    # Layout -----------------------------------------------------------------
    @property
    def checkpoint_location(self) -> str:
        return posixpath.join(self.root, "checkpoint")

    @property
    def quarantine_path(self) -> str:
        return posixpath.join(self.root, "quarantine")

    def _attempt(self, batch_id: int) -> str:
        return f"v{batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def _committed(self, folder: str, marker_part: str | None) -> dict[int, str]:
        """Batch id -> one committed attempt folder below ``folder``."""
        fs, base = _fs(self.spark, folder)
        if not fs.exists(base):
            return {}
        out: dict[int, str] = {}
        for status in sorted(fs.listStatus(base), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if not name.startswith("v"):
                continue
            path = status.getPath().toString()
            marker = posixpath.join(path, marker_part, "_SUCCESS") if marker_part else posixpath.join(path, "_SUCCESS")
            mfs, mp = _fs(self.spark, marker)
            if mfs.exists(mp):
                out.setdefault(int(name[1:13]), path)
        return out

    def committed_versions(self) -> list[int]:
        """Batch ids whose state is completely written (index committed)."""
        return sorted(self._committed(posixpath.join(self.root, "state"), "index"))

    # State ------------------------------------------------------------------
    def _schema(self, part: str) -> str:
        held = f"{self.key} bigint, requested_at timestamp, fetched_at timestamp"
        return held if part == "latest" else held + ", year int, datatype string, station string, value double"

    def bucket_folders(self, before: int | None = None) -> dict[int, str]:
        """The version folder that holds each bucket, as of the last batch committed (before ``before``)."""
        versions = self._committed(posixpath.join(self.root, "state"), "index")
        earlier = [v for v in versions if before is None or v < before]
        if not earlier:
            return {}
        index = self.spark.read.schema("bucket int, folder string").parquet(posixpath.join(versions[max(earlier)], "index"))
        return {row.bucket: posixpath.join(self.root, "state", row.folder) for row in index.collect()}

    def _state(self, folders: dict[int, str], part: str) -> DataFrame:
        """``latest`` or ``observations`` of the given buckets."""
        paths = [posixpath.join(folder, part, f"bucket={bucket}") for bucket, folder in sorted(folders.items())]
        reader = self.spark.read.schema(self._schema(part))
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self._schema(part))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the state (idempotent for a given batch id)."""
        key = self.key
        parsed = ws.parse_payload("payload")
        tagged = batch.select(key, "requested_at", "fetched_at", "http_status", "payload",
                              ws.failure_reason("payload", parsed).alias("reason")).persist()
        (tagged.where(F.col("reason").isNotNull())
         .select(key, "requested_at", "fetched_at", "http_status", "reason")
         .write.mode("errorifexists")
         .parquet(posixpath.join(self.quarantine_path, self._attempt(batch_id))))

        fetches = tagged.where(F.col("reason").isNull())
        candidates = (fetches.groupBy(key)
                      .agg(F.max_by(F.struct("requested_at", "fetched_at", "payload"),
                                    F.col("requested_at")).alias("_c"))
                      .select(key, "_c.*"))
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = {row.bucket for row in candidates.select(bucket).distinct().collect()}
        held = self.bucket_folders(batch_id)
        before = {b: folder for b, folder in held.items() if b in touched}
        prev_latest, prev_obs = self._state(before, "latest"), self._state(before, "observations")
        newer = (candidates.join(prev_latest.select(key, F.col("requested_at").alias("_held")), key, "left")
                 .where(F.col("_held").isNull() | (F.col("requested_at") > F.col("_held")))
                 .drop("_held"))
        # ``newer`` is recomputed by each write below; it depends only on this batch
        # and the committed previous version, so every recomputation agrees.
        latest = (prev_latest.join(newer.select(key), key, "left_anti")
                  .unionByName(newer.select(key, "requested_at", "fetched_at")))
        fresh = ws.flatten_observations(newer, key, keep=("requested_at", "fetched_at"))
        observations = (prev_obs.join(newer.select(key), key, "left_anti")
                        .unionByName(fresh.select(key, "requested_at", "fetched_at", "year",
                                                  "datatype", "station", "value")))
        attempt = self._attempt(batch_id)
        target = posixpath.join(self.root, "state", attempt)
        for part, rows in (("latest", latest), ("observations", observations)):
            (rows.select("*", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket")
             .parquet(posixpath.join(target, part)))
        folders = {b: posixpath.basename(folder) for b, folder in held.items()} | dict.fromkeys(touched, attempt)
        index = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        index.coalesce(1).write.mode("errorifexists").parquet(posixpath.join(target, "index"))
        tagged.unpersist()

    # Running ----------------------------------------------------------------
    def start(self, source: str, max_files_per_trigger: int | None = None,
              available_now: bool = True):
        """Start (or resume) the stream over a folder or file pattern of responses."""
        reader = self.spark.readStream.schema(WEATHER_RESPONSES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        fs, path = _fs(self.spark, source)
        if fs.exists(path) and fs.getFileStatus(path).isFile():
            # A single file: watch its folder, limited to that file name.
            reader = reader.option("pathGlobFilter", path.getName())
            source = path.getParent().toString()
        stream = reader.parquet(source)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_location))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_available(self, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process everything available now, then return the current observations."""
        query = self.start(source, max_files_per_trigger, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        return self.observations()

    def observations(self) -> DataFrame:
        """Flattened records of each region's latest usable fetch, as of the last committed batch."""
        return self._state(self.bucket_folders(), "observations").select(*OBSERVATION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """All unusable fetches seen so far, with their reasons (one attempt per batch)."""
        paths = list(self._committed(self.quarantine_path, None).values())
        if not paths:
            return self.spark.createDataFrame(
                [], f"{self.key} bigint, requested_at timestamp, fetched_at timestamp, "
                    "http_status int, reason string")
        return self.spark.read.parquet(*paths)
