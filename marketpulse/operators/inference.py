"""Batch model inference as Spark jobs with injected models.

``classify`` sends every classifier input (one row per request and model) to
its model and lands the raw reply; ``generate`` does the same for prompts to
a generative model.  Each call is independent and not retried: a failure
becomes an ``error`` row and the other rows go on.  Models are built once per
task by the factory the caller passes, and rows arrive in Arrow batches.
The landed rows have the shape of the stored reply tables, so the per-model
results, votes and reports read them unchanged.  Calls are made at least
once; land the output before reading it twice.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("model_id", T.StringType()),
    T.StructField("response", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType())])

LLM_REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("replied_at", T.TimestampType())])


@dataclasses.dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings sent with every prompt."""

    max_gen_len: int = 512
    temperature: float = 0.5
    top_p: float = 0.9


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _classify_partition(scorer_factory: Callable, clock: Callable[[], dt.datetime]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                try:
                    resp, err = score(r.model_id, r.input_text), None
                except Exception as exc:  # one model's failure does not stop the others
                    resp, err = None, str(exc)
                out.append((r.request_id, r.model_id, resp, err, clock()))
            yield pd.DataFrame(out, columns=[f.name for f in REPLY_SCHEMA.fields])
    return run


def _spread(rows: DataFrame, partitions: int | None) -> DataFrame:
    return rows if partitions is None else rows.repartition(partitions)


def classify(inputs: DataFrame, scorer_factory: Callable, clock: Callable[[], dt.datetime] = _now,
             partitions: int | None = None) -> DataFrame:
    """Score each (request_id, model_id, input_text) row; ``score(model_id, text)`` returns the reply text.

    ``partitions`` is the number of tasks that share the calls evenly; without
    it the calls run wherever the inputs are.
    """
    rows = _spread(inputs.select("request_id", "model_id", "input_text"), partitions)
    return rows.mapInPandas(_classify_partition(scorer_factory, clock), REPLY_SCHEMA)


def _generate_partition(generator_factory: Callable, settings: GenerationSettings,
                        clock: Callable[[], dt.datetime]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = generator_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                try:
                    resp, err = generate(r.prompt, settings), None
                except Exception as exc:  # a failed call becomes an error row
                    resp, err = None, str(exc)
                out.append((r.request_id, resp, err, clock()))
            yield pd.DataFrame(out, columns=[f.name for f in LLM_REPLY_SCHEMA.fields])
    return run


def generate(prompts: DataFrame, generator_factory: Callable, settings: GenerationSettings = GenerationSettings(),
             clock: Callable[[], dt.datetime] = _now, partitions: int | None = None) -> DataFrame:
    """Send each (request_id, prompt) to the generator; ``generate(prompt, settings)`` returns the reply JSON.

    ``partitions`` is as in :func:`classify`.
    """
    rows = _spread(prompts.select("request_id", "prompt"), partitions)
    return rows.mapInPandas(_generate_partition(generator_factory, settings, clock), LLM_REPLY_SCHEMA)


def with_reply_ids(replies: DataFrame) -> DataFrame:
    """Add a ``reply_id`` that is stable for the same request, model and reply time."""
    cols = [c for c in ("request_id", "model_id", "replied_at") if c in replies.columns]
    return replies.withColumn("reply_id", F.xxhash64(*cols))
