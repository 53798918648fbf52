"""Streaming inference for premium quote requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from scorebook.learning.stages import PREDICTION_COLUMN
from scorebook.premium.model import PremiumModel
from scorebook.premium.quotes import BAD_COLUMN, REQUEST_ID, conform_requests
from scorebook.sources.store import Store
from scorebook.streaming.feeds import store_sink, thin_repeats

ANSWERS = "answers"


def answer_requests(
    feed: DataFrame, model: PremiumModel, output: str
) -> DataStreamWriter:
    """Append one row to ``answers`` per request, with its ``prediction`` or the ``bad_column`` that failed validation.

    No watermark is set, since duplicates can arrive arbitrarily late; the state is one id per request.
    """
    store = Store(feed.sparkSession, output)

    def write_batch(predictions: DataFrame, batch_name: str) -> None:
        store.begin(batch_name).write_all({ANSWERS: predictions}).commit()

    conformed = conform_requests(
        thin_repeats(feed, [REQUEST_ID]), model.preprocessor.inputs, "requested_at"
    )
    price = when(col(BAD_COLUMN).isNull(), col(PREDICTION_COLUMN)).alias(
        PREDICTION_COLUMN
    )
    return store_sink(
        model.predict(conformed).select(REQUEST_ID, "requested_at", BAD_COLUMN, price),
        store,
        write_batch,
    )


def answers(store: Store) -> DataFrame:
    """Read all responses written by :func:`answer_requests`."""
    return store.read(
        ANSWERS,
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, bad_column STRING, prediction DOUBLE",
    )
