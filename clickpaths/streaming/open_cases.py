"""A live list of customers whose case is still unresolved.

The stream keeps, for each customer, the clicks after the latest one that resolved a
case, in event time. All earlier clicks can never matter again and are dropped. A
late click takes its place in event time, so it may lengthen a customer's open case,
cut it short or close it.

Every change of a customer's case is appended to a table of changes; the newest one
counts. Each task first reduces its clicks to what can still matter: a customer's latest
resolving click and the clicks after it, packed into one row. So even a customer with a
large share of all clicks brings little to the task that follows the case. The state
lies in RocksDB under the checkpoint, one value for each customer. Clicks of a long open
case are moved to a list beside it, which is read again only when a late resolving click
falls between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickpaths.config import let_workers_import

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CASE = "case_start bigint, last_click bigint, clicks bigint, last_page int"
CHANGE = f"userid int, {CASE}, change bigint"
BEFORE_ALL = -2**63
# The clicks of one millisecond: how many, and the last one's page.
MOMENT = np.dtype([("time", "<i8"), ("clicks", "<i8"), ("page", "<i4")])
CLICK = np.dtype([("user", "<i4"), *((name, MOMENT[name]) for name in MOMENT.names), ("resolved", "?")])
# Clicks that a task reduces at a time, and bytes of packed clicks kept within a customer's state.
GATHERED_CLICKS, RECENT_BYTES = 400_000, 20_000


def latest_clicks(clicks: np.ndarray) -> np.ndarray:
    """Of each user the latest resolving click and the moments after it, by user and time."""
    clicks = clicks[np.lexsort((clicks["page"], clicks["time"], clicks["user"]))]
    first = np.flatnonzero(np.diff(clicks["user"], prepend=clicks["user"][:1] - 1))
    if not len(first):
        return clicks
    resolved = np.maximum.reduceat(np.where(clicks["resolved"], clicks["time"], BEFORE_ALL), first)
    ends = np.zeros(np.count_nonzero(resolved > BEFORE_ALL), CLICK)
    ends["user"], ends["time"], ends["resolved"] = clicks["user"][first][resolved > BEFORE_ALL], resolved[resolved > BEFORE_ALL], True
    later = clicks[clicks["time"] > np.repeat(resolved, np.diff([*first, len(clicks)]))]
    edge = np.ones(len(later), bool)
    edge[1:] = (later["user"][1:] != later["user"][:-1]) | (later["time"][1:] != later["time"][:-1])
    edge = np.flatnonzero(edge)
    moments = later[np.append(edge[1:], len(later)) - 1] if len(edge) else later
    if len(edge):
        moments["clicks"] = np.add.reduceat(later["clicks"], edge)
    both = np.concatenate([ends, moments])
    return both[np.lexsort((both["time"], both["user"]))]


def pack_users(clicks: np.ndarray) -> pa.RecordBatch:
    """One row per user of `latest_clicks`: the time of the resolving click and the packed moments."""
    first = np.flatnonzero(np.diff(clicks["user"], prepend=clicks["user"][:1] - 1))
    resolved = np.where(clicks["resolved"][first], clicks["time"][first], BEFORE_ALL)
    later = clicks[~clicks["resolved"]]
    moments = np.zeros(len(later), MOMENT)
    for name in MOMENT.names:
        moments[name] = later[name]
    ends = np.searchsorted(later["user"], clicks["user"][first], "right") * MOMENT.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(moments.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(clicks["user"][first]), pa.array(resolved), packed], ["userid", "resolved", "moments"])


def reduce_clicks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The clicks of a task (userid, epochtime, pageid_target, case_status), reduced and packed."""
    held, total = [], 0
    for batch in batches:
        clicks = np.ones(batch.num_rows, CLICK)
        for name, column in zip(("user", "time", "page", "resolved"), batch.columns, strict=True):
            clicks[name] = column.to_numpy(zero_copy_only=False)
        held.append(clicks)
        total += len(clicks)
        if total > GATHERED_CLICKS:
            held = [latest_clicks(np.concatenate(held))]
            total = len(held[0])
            if total > GATHERED_CLICKS // 2:
                yield pack_users(held[0])
                held, total = [], 0
    if total:
        yield pack_users(latest_clicks(np.concatenate(held)))


@dataclass(frozen=True)
class OpenCase:
    """The clicks after `resolved`, the time of the latest resolving click, in sum.
    `change` numbers the states that were reported. `recent` has packed moments of the
    case; the others are in `blocks` entries of the list beside it."""
    resolved: int = BEFORE_ALL
    case_start: int = 0
    last_click: int = BEFORE_ALL
    clicks: int = 0
    last_page: int = 0
    change: int = 0
    recent: bytes = b""
    blocks: int = 0


class CaseFollower(StatefulProcessor):
    """Keeps one customer's open clicks and reports the case after each batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.case = handle.getValueState("case", f"resolved bigint, {CASE}, change bigint, recent binary, blocks int")
        self.earlier = handle.getListState("earlier", "moments binary")

    def resolve(self, case: OpenCase, resolved: int) -> OpenCase:
        """The case once all clicks up to `resolved` are dropped."""
        if case.clicks and case.case_start > resolved:
            return replace(case, resolved=resolved)
        kept = []
        if case.clicks and case.last_click > resolved:
            kept = [case.recent, *(bytes(moments) for (moments,) in (self.earlier.get() if case.blocks else ()))]
        if case.blocks:
            self.earlier.clear()
        rest = OpenCase(resolved, change=case.change)
        for moments in kept:
            rest = self.add(rest, moments)
        return rest

    def add(self, case: OpenCase, packed: bytes) -> OpenCase:
        """Takes in those packed moments that are after the latest resolving click."""
        moments = np.frombuffer(packed, MOMENT)
        moments = moments[moments["time"] > case.resolved]
        if not len(moments):
            return case
        start, last = int(moments["time"].min()), int(moments["time"].max())
        page = int(moments["page"][moments["time"] == last].max())
        if case.clicks:
            start, (last, page) = min(start, case.case_start), max((last, page), (case.last_click, case.last_page))
        recent, blocks = case.recent + moments.tobytes(), case.blocks
        if len(recent) > RECENT_BYTES:
            self.earlier.appendValue((recent,))
            recent, blocks = b"", blocks + 1
        return OpenCase(case.resolved, start, last, case.clicks + int(moments["clicks"].sum()), page, case.change, recent, blocks)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        known = self.case.get()
        before = OpenCase(*known[:6], bytes(known[6]), known[7]) if known else OpenCase()
        case = before
        for row in rows:
            if row.resolved > case.resolved:
                case = self.resolve(case, row.resolved)
            case = self.add(case, row.moments)
        if case != before:
            case = replace(case, change=case.change + 1)
            self.case.update(astuple(case))
            if case.clicks or before.clicks:
                yield Row(userid=key[0], case_start=case.case_start, last_click=case.last_click, clicks=case.clicks,
                          last_page=case.last_page, change=case.change)


def case_changes(clicks: DataFrame) -> DataFrame:
    """The stream of changes of open cases from a stream of usable clicks: userid,
    case_start, last_click, clicks, last_page and `change`, which counts up for each
    user. A change to no clicks means that the case was resolved."""
    spark = clicks.sparkSession
    let_workers_import(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return (clicks.select("userid", "epochtime", "pageid_target", "case_status")
            .mapInArrow(reduce_clicks, "userid int, resolved bigint, moments binary").groupBy("userid")
            .transformWithState(CaseFollower(), CHANGE, "Append", "None"))


def follow_open_cases(clicks: DataFrame, path: str, checkpoint: str, trigger: str = "5 seconds", once: bool = False) -> StreamingQuery:
    """Starts the query that appends the changes to the table at `path`. It runs until
    stopped, or with `once` until all available clicks are read. A restart with the same
    checkpoint goes on where the last finished batch ended."""
    writer = case_changes(clicks).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)).start(path)


def read_open_cases(spark: SparkSession, path: str) -> DataFrame:
    """The list as it stands: one row for each user with an open case."""
    newest = spark.read.schema(CHANGE).parquet(path).groupBy("userid").agg(
        F.max_by(F.struct("case_start", "last_click", "clicks", "last_page"), "change").alias("case"))
    return newest.select("userid", "case.*").where("clicks > 0")
