"""Judge web addresses by rules, and by a learned model where no rule fits.

A rule names a host and a path.  It fits the host with all its subdomains, for paths that
begin with the rule's path.  Addresses that rules judge also serve as labels: gradient-boosted
trees learn from their lexical features, and from how often their host's last label and
their path's first part are blocked, to judge the rest.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import settle

#: Labelled addresses that the trees are fitted on, chosen by a hash.
MAX_LABELLED = 20_000
TREES, DEPTH = 20, 4
#: Parts that labelled addresses are dealt into by a hash.  The first one is held out from fitting.
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty without ``://``."""
    found = F.instr(url, "://")
    after = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL if none does.

    ``rules`` are pairs of a verdict and a host with a path, such as ``("block", "net/fr/")``.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        of, _, below = text.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{below}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def lexical_features(url: str) -> list[float]:
    """Length, path depth, share of digits, entropy, parameters, and the host's length, labels and hyphens."""
    n = max(1, len(url))
    address, _, query = url.partition("?")
    host, _, path = address.partition("://")[2].partition("/")
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    digits = sum(map(url.count, string.digits))
    params = query.count("&") + 1 if query else 0
    return [*map(float, (len(url), path.count("/"))), digits / n, entropy, *map(float, (params, len(host), host.count(".") + 1, host.count("-")))]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _lexical(urls: pd.Series) -> pd.Series:
    return urls.fillna("").map(lexical_features)


#: Parts of an address whose share of blocked addresses is a feature: the host's last label and the path's first part.
_PARTS = {"suffix": "substring_index(host, '.', -1)", "opening": "split_part(path, '/', 2)"}


def _with_rates(ruled: DataFrame) -> DataFrame:
    """Add ``rates``: for each part in ``_PARTS`` how often rules block it.

    An address's own label, and those of its fold, do not count towards its rates, or else a
    part that comes only once would tell its label.  Four made-up labels, half of them
    blocked, keep the rate of a part without labels even.  How common a part is says nothing
    about it and grows with the table, so it is no feature.
    """

    def rate(fold: int) -> Column:
        others = F.col("fold") != fold
        return (F.count_if(others & (F.col("said") == "block")) + 2) / (F.count_if(others & F.col("said").isNotNull()) + 4)

    out = ruled.withColumn("rates", F.array().cast("array<double>"))
    for name, part in _PARTS.items():
        counts = ruled.groupBy(F.expr(part).alias(name)).agg(F.array(*map(rate, range(FOLDS + 1))).alias("by_fold"))
        out = out.join(settle(counts, name), F.expr(part) == F.col(name)).select(
            *ruled.columns, F.concat("rates", F.array(F.get("by_fold", "fold"))).alias("rates")
        )
    return out


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Judge every page's ``url``: ``page`` (the input row as a struct), ``host``, ``path``, ``rule``, ``verdict``.

    Also returns ``labelled``, whether a rule decided, ``learned``, the model's own verdict for
    every row, and ``held_out``, whether a labelled row took no part in fitting.  On those
    rows ``learned`` against ``verdict`` tells the model's accuracy.

    A NULL address is judged like an empty one.  If the rules label no address to fit on, or
    all of them alike, there is nothing to learn and the model allows everything.
    """
    host, path = host_and_path(F.col("page.url"))
    split = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    rule, said = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = split.select("*", rule.alias("rule"), said.alias("said"))
    # Rows without a label are in no fold: all labels count for them.
    fold = F.when(F.col("said").isNull(), FOLDS).otherwise(F.pmod(F.xxhash64("page.url"), F.lit(FOLDS))).cast("int")
    ruled = ruled.withColumn("fold", fold)

    told, blocked = ruled.where("fold > 0").agg(F.count("said"), F.count_if(F.col("said") == "block")).first()
    share = blocked / max(told, 1)
    described = _with_rates(ruled).select(
        *ruled.columns, array_to_vector(F.concat(_lexical(F.col("page.url")), "rates")).alias("features")
    )
    if 0 < share < 1:
        sample = described.where("said is not null and fold > 0").orderBy(F.xxhash64("page.url"), "page.url").limit(max_labelled)
        fitted = settle(sample.select("features", (F.col("said") == "block").cast("double").alias("label")), "labelled-urls")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, predictionCol="predicted").fit(fitted)
        learned = trees.transform(described).withColumn(
            "learned", F.when(F.col("predicted") == 1.0, F.lit("block")).otherwise(F.lit("allow"))
        )
    else:
        learned = described.withColumn("learned", F.lit("allow"))
    return learned.select(
        "page", "host", "path", "rule", F.coalesce("said", "learned").alias("verdict"),
        F.col("said").isNotNull().alias("labelled"), "learned",
        (F.col("fold") == 0).alias("held_out"),
    )
