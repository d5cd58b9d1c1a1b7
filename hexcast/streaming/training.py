"""Training the demand elastic net on rows collected from the envelope stream."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..operators import features as ft
from ..plans.training import result_frame, train_elastic_net
from .jobs import collect_messages

ORDER = ("period_start", "msg_id", "position")


def envelope_training_rows(rows: DataFrame, service_types: Sequence[int] | None = (1,)) -> DataFrame:
    """Lag rows from collected envelope rows: signals of the chosen types (filtered after the type
    is parsed), lags along each series by (period_start, msg_id, position) with no period
    de-duplication, incomplete rows dropped.  One series may hold a large share of all rows."""
    sig = env.rows_to_signals(rows)
    if service_types:
        sig = sig.where(F.col("service_type").isin([int(s) for s in service_types]))
    return ft.complete_rows(ft.add_lags_by_hour(sig, ORDER))


def stream_train_elastic_net(spark: SparkSession, messages: DataFrame, staging_path: str,
                             checkpoint: str, ledger_path: str, run_dir: str, train_date,
                             service_types: Sequence[int] = (1,), force: bool = False,
                             alpha: float = 0.3, l1_ratio: float = 0.1, seed: int = 42,
                             subject: str = env.DEFAULT_SUBJECT, max_messages: int | None = None,
                             timeout_seconds: float | None = None) -> DataFrame:
    """Collect envelope rows from the stream, then train and record the run, ledger-guarded.

    One result row: status, hexagons, rows, mae, rmse ('skipped' with null metrics when the date
    is already trained and not forced).  The guard is checked before anything is collected.  All
    available messages are collected; if a timeout ends that early, the status is 'incomplete' and
    nothing is trained or marked.  What was staged is kept, so a later run with the same paths goes on.
    """
    from ..operators import ledger as lg
    if not force and lg.is_trained(lg.read_ledger(spark, ledger_path), train_date):
        return result_frame(spark, {"status": "skipped"}, with_series=False)
    rows, complete = collect_messages(spark, messages, staging_path, checkpoint, subject,
                                      max_messages, timeout_seconds)
    if not complete:
        return result_frame(spark, {"status": "incomplete"}, with_series=False)
    train_rows = envelope_training_rows(rows, service_types)
    result = train_elastic_net(spark, train_rows, ledger_path, run_dir, train_date, force,
                               alpha, l1_ratio, seed, key=("msg_id", "position"))
    return result_frame(spark, result, with_series=False)
