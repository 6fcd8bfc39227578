"""How reliable labellers are, judged by each other: no true labels are needed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fitting ends when no request's belief in a label changes by more than this.
TOLERANCE = 1e-6


def fitted_shares(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """``share[model, true, said]`` by expectation maximisation over weighted patterns of votes.

    ``votes[pattern, model, label]`` is 1 where a model said a label.
    """
    belief = votes.sum(axis=1) / votes.sum(axis=(1, 2))[:, None]
    while True:
        prior = weight @ belief / weight.sum()
        said = np.einsum("p,pt,pms->mts", weight, belief, votes)
        share = (1 + said) / (votes.shape[2] + said.sum(axis=2, keepdims=True))
        likely = prior * np.exp(np.einsum("pms,mts->pt", votes, np.log(share)))
        after = likely / likely.sum(axis=1, keepdims=True)
        if np.abs(after - belief).max() <= TOLERANCE:
            said = np.einsum("p,pt,pms->mts", weight, after, votes)
            return (1 + said) / (votes.shape[2] + said.sum(axis=2, keepdims=True))
        belief = after


def label_shares(results: DataFrame, labels: list[str]) -> DataFrame:
    """For each ``alias`` and true label, how often it says each label, with its number of votes for that one.

    ``results`` has at most one row per ``request_id`` and ``alias``, with a ``label`` out of ``labels``.  Requests with equal
    votes are alike, so Spark counts them by their votes; the fit then reads one row for each combination of votes,
    which are as few as the models are (63 for three models), not as many as the requests.
    """
    spark = results.sparkSession
    votes = F.sort_array(F.collect_list(F.struct("alias", "label"))).alias("votes")
    patterns = results.groupBy("request_id").agg(votes).groupBy("votes").count().orderBy("votes").collect()
    names = sorted({v.alias for p in patterns for v in p.votes})
    cast = np.zeros((len(patterns), len(names), len(labels)))
    for i, pattern in enumerate(patterns):
        for v in pattern.votes:
            cast[i, names.index(v.alias), labels.index(v.label)] = 1
    weight = np.array([p["count"] for p in patterns], dtype=float)
    share = fitted_shares(cast, weight) if patterns else cast
    total = np.einsum("p,pms->ms", weight, cast)
    rows = [(name, true, said, float(share[m, t, s]), int(total[m, s]))
            for m, name in enumerate(names) for t, true in enumerate(labels) for s, said in enumerate(labels)]
    return spark.createDataFrame(rows, "alias string, true_label string, said_label string, share double, n_votes long")
