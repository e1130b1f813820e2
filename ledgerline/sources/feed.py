"""The loan-application web feed as a Spark data source: executors fetch, the driver never does.

``fetch_feed`` gives one input partition per URL; each task fetches its URL
(``http``, ``https`` or ``file``) and yields one raw response row with the
same columns as the recorded ``loan_feed`` table: FETCH_ID, URL, FETCHED_AT,
STATUS_CODE (null when there was no response) and BODY. ``read_json_feed``
stores the responses once (every action on the source would fetch again) and
parses them into loan records with the rules of the feed ingest: failed or
malformed fetches give no rows, so the other tables still load.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import LOAN_COLUMNS, classify_fetches, feed_records
from ..session import settled, work_dir
from .versioned import attempt_path, is_committed, list_dirs

log = logging.getLogger(__name__)

FEED_SOURCE = "ledgerline_loan_feed"
FEED_SCHEMA = "FETCH_ID bigint, URL string, FETCHED_AT timestamp, STATUS_CODE int, BODY string"


def _feed_source_class():
    """The data source classes, built inside a function so that executors receive
    them by value and need no installed copy of this package."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class FeedPartition(InputPartition):
        def __init__(self, fetch_id: int, url: str):
            super().__init__((fetch_id, url))
            self.fetch_id = fetch_id
            self.url = url

    class FeedReader(DataSourceReader):
        def __init__(self, options):
            self.urls = json.loads(options.get("urls", "[]"))
            self.timeout = float(options.get("timeout", "30"))
            self.first_id = int(options.get("first_fetch_id", "1"))

        def partitions(self):
            return [FeedPartition(self.first_id + i, u) for i, u in enumerate(self.urls)]

        def read(self, partition):
            yield self.fetch(partition.fetch_id, partition.url)

        def fetch(self, fetch_id, url):
            import datetime
            import urllib.error
            import urllib.request
            fetched = datetime.datetime.now(datetime.timezone.utc)
            status, body = None, None
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as response:
                    status = getattr(response, "status", None) or 200
                    body = response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as error:
                status = error.code
                body = error.read().decode("utf-8", errors="replace")
            except (urllib.error.URLError, OSError, ValueError):
                status, body = None, None
            return fetch_id, url, fetched, status, body

    class FeedDataSource(DataSource):
        @classmethod
        def name(cls):
            return FEED_SOURCE

        def schema(self):
            return FEED_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options)

    return FeedDataSource


def fetch_feed(spark: SparkSession, urls: list[str], timeout: float = 30.0,
               first_fetch_id: int = 1) -> DataFrame:
    """Raw responses of the feed URLs, fetched by executors, one partition per URL."""
    spark.dataSource.register(_feed_source_class())
    return (spark.read.format(FEED_SOURCE).option("urls", json.dumps(list(urls)))
            .option("timeout", str(timeout)).option("first_fetch_id", str(first_fetch_id)).load())


#: Requests made to one address at most, and seconds before the second; each further pause is twice as long.
TRIES = 4
PAUSE = 1.0
ANSWERS = "URL_ID bigint, REQUESTS int, FETCHED_AT timestamp, STATUS_CODE int, BODY string, OUTCOME string, AGAIN boolean"


def answers(spark: SparkSession, target: str) -> DataFrame:
    """All replies stored under ``target``, one row per request."""
    runs = [f"{target}/{run}" for run in list_dirs(spark, target) if is_committed(spark, f"{target}/{run}")]
    return spark.read.schema(ANSWERS).parquet(*runs) if runs else spark.createDataFrame([], ANSWERS)


def ask_until_usable(spark: SparkSession, addresses: DataFrame, ask: Callable[[DataFrame], DataFrame], target: str,
                     tries: int = TRIES, pause: float = PAUSE) -> DataFrame:
    """Request every address (URL_ID, unique) until its reply is usable, and return the last reply of each.

    ``ask`` gets addresses with REQUESTS, the number of this request, and adds
    STATUS_CODE (null for no response) and BODY. All open addresses are asked side by side,
    then all those that failed briefly are asked again after a pause. That is no response, status
    429 or 5xx, or an unusable body; any other status ends an address. Replies are stored
    under ``target`` as they come, and what is stored is not requested again, also after a restart.
    """
    repeated = False
    while True:
        so_far = answers(spark, target).groupBy("URL_ID").agg(F.max("REQUESTS").alias("N"), F.min("AGAIN").alias("OPEN"))
        waiting = addresses.join(so_far, "URL_ID", "left").where(F.coalesce(F.col("OPEN") & (F.col("N") < tries), F.lit(True)))
        waiting = settled(waiting.withColumn("REQUESTS", F.coalesce("N", F.lit(0)) + 1).drop("N", "OPEN"))
        if waiting.isEmpty():
            break
        if repeated:
            time.sleep(pause)
            pause *= 2
        replies = classify_fetches(ask(waiting).withColumn("FETCHED_AT", F.current_timestamp()))
        status = F.col("STATUS_CODE")
        brief = status.isNull() | (status == 429) | status.between(500, 599) | (F.col("OUTCOME") == "malformed")
        replies.select("URL_ID", "REQUESTS", "FETCHED_AT", "STATUS_CODE", "BODY", "OUTCOME", brief.alias("AGAIN")).write.parquet(attempt_path(target))
        repeated = True
    last = F.max_by(F.struct("REQUESTS", "FETCHED_AT", "STATUS_CODE", "BODY", "OUTCOME"), "REQUESTS").alias("LAST")
    return answers(spark, target).groupBy("URL_ID").agg(last).select("URL_ID", "LAST.*")


def recorded(addresses: DataFrame) -> DataFrame:
    """Replies from the addresses' own column REPLIES, which has what each request got when it was recorded."""
    reply = F.get("REPLIES", F.col("REQUESTS") - 1)
    return addresses.withColumns({"STATUS_CODE": reply["STATUS_CODE"], "BODY": reply["BODY"]})


def live(timeout: float = 30.0) -> Callable[[DataFrame], DataFrame]:
    """Requests over the network, made by the tasks that hold the addresses."""
    reader = _feed_source_class()({}).reader(None)
    reader.timeout = timeout

    def fetch(batches):
        import pandas as pd
        for rows in batches:
            found = [reader.fetch(i, url or "")[3:] for i, url in zip(rows["URL_ID"], rows["URL"])]
            replies = pd.DataFrame(found, columns=["STATUS_CODE", "BODY"]).astype({"STATUS_CODE": "Int32"})
            yield pd.concat([rows[["URL_ID", "REQUESTS"]].reset_index(drop=True), replies], axis=1)

    def ask(addresses: DataFrame) -> DataFrame:
        spread = addresses.select("URL_ID", "REQUESTS", "URL").repartition(addresses.sparkSession.sparkContext.defaultParallelism)
        return spread.mapInPandas(fetch, "URL_ID bigint, REQUESTS int, STATUS_CODE int, BODY string")

    return ask


def stored_responses(spark: SparkSession, urls: DataFrame, timeout: float = 30.0, pause: float = PAUSE) -> DataFrame:
    """The final response of every row of ``urls`` (FETCH_ID, URL), requested again after brief failures and stored.

    Failed and malformed fetches stay in the table; :func:`log_outcomes` counts and logs them.
    """
    addresses = urls.select(F.col("FETCH_ID").alias("URL_ID"), "URL")
    last = ask_until_usable(spark, addresses, live(timeout), work_dir(spark, "loan_feed_responses"), pause=pause)
    return last.join(addresses, "URL_ID").select(F.col("URL_ID").alias("FETCH_ID"), "URL", "FETCHED_AT", "STATUS_CODE", "BODY")


def log_outcomes(responses: DataFrame) -> dict[str, int]:
    """Fetches by outcome; everything but usable ones is logged."""
    outcomes = {r["OUTCOME"]: r["count"] for r in classify_fetches(responses).groupBy("OUTCOME").count().collect()}
    for outcome, n in outcomes.items():
        if outcome != "ok":
            log.warning("loan feed: %d fetches skipped as %s", n, outcome)
    return outcomes


def read_json_feed(spark: SparkSession, urls: list[str], on_error: str = "raise",
                   timeout: float = 30.0) -> DataFrame:
    """Typed loan records from the feed; the responses are fetched once and stored.

    With ``on_error="raise"`` the read fails when no fetch is usable, so an
    outage cannot replace good data with an empty table; with ``"empty"`` the
    result is then an empty table with the declared columns.
    """
    if on_error not in ("raise", "empty"):
        raise ValueError("on_error must be 'raise' or 'empty'")
    path = work_dir(spark, "loan_feed_responses")
    fetch_feed(spark, urls, timeout).write.mode("errorifexists").parquet(path)
    responses = spark.read.parquet(path)
    outcomes = log_outcomes(responses)
    if not outcomes.get("ok") and on_error == "raise":
        raise RuntimeError(f"no usable loan feed response: {outcomes}")
    return feed_records(responses).select("FETCH_ID", *LOAN_COLUMNS)
