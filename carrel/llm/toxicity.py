"""Score texts for toxicity while mitigating identity term bias.

Abuse often names its target, so a naive classifier learns to treat identity terms as toxic. To counter this, each
labelled text is paired with a counterfactual with its identity terms swapped, and the score difference is penalised.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.arrays import HashIndex, lists
from carrel.llm.corpus import select_id_and_text, sample_labelled_docs
from carrel.llm.tasks import map_texts, ship_package, iter_slices
from carrel.llm.toxicity_model import (
    SparseRows,
    ToxicityModel,
    featurize,
    fit_weights,
    hash_terms,
)
from carrel.llm.words import Words
from carrel.sources.scratch import materialize, short_lived_scratch

# Lowercase identity terms. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
REJECTION_SCORE = 0.7

_SPARSE_ENTRIES_SCHEMA = "array<struct<column: int, value: float>>"


def swap_identities(
    texts: pa.Array, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> pa.Array:
    """Replace each identity term with another from its group, chosen deterministically by a hash of the text."""
    term_lookup = {
        term: (group, index)
        for group in groups
        if len(group) > 1
        for index, term in enumerate(group)
    }

    def swap(text: str) -> str:
        text_hash = zlib.crc32(text.encode())

        def replace_term(match: re.Match) -> str:
            group, index = term_lookup.get(match[0].lower(), (None, 0))
            return (
                group[(index + 1 + text_hash % (len(group) - 1)) % len(group)]
                if group
                else match[0]
            )

        return re.sub(r"\w+", replace_term, text)

    has_term = pc.match_substring_regex(
        texts, "|".join(map(re.escape, term_lookup)), ignore_case=True
    )
    return pc.replace_with_mask(
        texts,
        has_term,
        pa.array(map(swap, texts.filter(has_term).to_pylist()), texts.type),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, overall and among toxic texts."""
    for batch in batches:
        for rows in iter_slices(pc.binary_length(batch["text"])):
            words = Words.alphanumeric(batch["text"][rows])
            hashes, word_indices = hash_terms(words)
            text_indices = words.texts()[word_indices]
            labels = batch["label"][rows].to_numpy()[text_indices]
            occurrences = pa.table(
                {"term": hashes.view(np.int64), "text": text_indices, "toxic": labels}
            )
            distinct = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = distinct.group_by("term", use_threads=False).aggregate(
                [("toxic", "count"), ("toxic", "sum")]
            )
            yield from counts.rename_columns(["term", "texts", "toxic"]).to_batches()


def _fit_initial_model(sample: DataFrame, max_terms: int) -> ToxicityModel:
    """Select the terms most associated with toxicity and weight each independently, as in naive Bayes.

    The G statistic threshold grows with sample size, since larger samples have more terms that could pass by chance.
    """
    n_docs, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    if not 0 < n_toxic < n_docs:
        return ToxicityModel(HashIndex(np.zeros(0, np.uint64)), np.zeros(2))
    ship_package(sample.sparkSession)
    counts = sample.mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    ).groupBy("term")

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    total, toxic = F.sum("texts"), F.sum("toxic")
    split_ll = log_likelihood(toxic, total) + log_likelihood(
        n_toxic - toxic, n_docs - total
    )
    g_stat = F.when(
        toxic / total > n_toxic / n_docs,
        2 * (split_ll - log_likelihood(F.lit(n_toxic), F.lit(n_docs))),
    )
    log_ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log(
        (total - toxic + 1) / (n_docs - n_toxic + 2)
    )
    term_stats = counts.agg(g_stat.alias("evidence"), log_ratio.alias("weight"))
    significant_terms = term_stats.where(F.col("evidence") >= 2 * math.log(n_docs))
    top_terms = (
        significant_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )
    terms = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    return ToxicityModel(
        HashIndex(terms),
        np.array([*(top_terms[index].weight for index in np.argsort(terms)), 0, 0]),
    )


def _sparse_rows_to_arrow(matrix: SparseRows) -> pa.Array:
    fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    sizes = np.bincount(matrix.rows, minlength=matrix.height)
    return lists(pa.StructArray.from_arrays(fields, ["column", "value"]), sizes)


def _arrow_to_sparse_rows(entries: pa.ChunkedArray) -> SparseRows:
    columns, values = (field.to_numpy() for field in pc.list_flatten(entries).flatten())
    rows = pc.list_parent_indices(entries).to_numpy()
    return SparseRows(
        len(entries),
        rows.astype(np.int64),
        columns.astype(np.int64),
        values.astype(np.float64),
    )


def _build_training_examples(
    texts: pa.Array, rough: ToxicityModel, groups: Sequence[Sequence[str]]
) -> pa.Array:
    """Return the features of each text's most toxic passage and their deltas when identity terms are swapped."""
    n_features = len(rough.weights)
    passages, counts = featurize(texts, rough.vocabulary)
    top_rows = rough.worst_passages(passages, counts)
    original = passages.take(top_rows)
    swapped = featurize(swap_identities(texts, groups), rough.vocabulary)[0].take(
        top_rows
    )
    flat_indices = np.concatenate(
        [matrix.rows * n_features + matrix.columns for matrix in (original, swapped)]
    )
    cells, inverse = np.unique(flat_indices, return_inverse=True)
    delta = np.bincount(inverse, np.concatenate([original.values, -swapped.values]))
    deltas = SparseRows(
        len(texts), *np.divmod(cells[delta != 0], n_features), delta[delta != 0]
    )
    return pa.StructArray.from_arrays(
        [_sparse_rows_to_arrow(original), _sparse_rows_to_arrow(deltas)],
        ["features", "changes"],
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    l1_penalty: float = 5e-5,
    max_rows: int = 20_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents; ``fairness`` is the weight of the counterfactual penalty.

    Spark selects the ``max_terms`` most predictive words and stems and counts them in each text's most toxic passage.
    Only that sparse matrix is collected for fitting. Null labels are ignored. With no labelled data, all scores are 0.5.
    """
    terms = [term for group in identity_terms for term in group]
    if np.any(Words.alphanumeric(pa.array(terms, pa.string())).counts != 1):
        raise ValueError("Every identity term must be a single word")
    with short_lived_scratch(docs.sparkSession):
        sample = sample_labelled_docs(
            select_id_and_text(docs, id_col, text_col),
            labels.select(id_col, label_col),
            max_rows,
        )
        sample = materialize(sample.withColumn("text", F.make_valid_utf8("text")))
        initial_model = _fit_initial_model(sample, max_terms)
        build_examples = partial(
            _build_training_examples, rough=initial_model, groups=identity_terms
        )
        example = map_texts(
            F.col("text"),
            build_examples,
            f"struct<features: {_SPARSE_ENTRIES_SCHEMA}, changes: {_SPARSE_ENTRIES_SCHEMA}>",
        )
        examples = sample.select(
            F.xxhash64("text").alias("order"), "label", example.alias("example")
        )
        table = (
            examples.select("order", "label", "example.*").toArrow().sort_by("order")
        )
    features = _arrow_to_sparse_rows(table["features"])
    deltas = _arrow_to_sparse_rows(table["changes"])
    weights = fit_weights(
        features,
        table["label"].to_numpy(),
        deltas,
        len(initial_model.weights),
        fairness,
        l1_penalty,
    )
    return ToxicityModel(initial_model.vocabulary, weights)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that each full text is toxic, based on the text alone. Null is scored as empty text."""
    return map_texts(text, model.scores, "double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = REJECTION_SCORE,
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Each is scored independently on ``text_col`` only."""
    return docs.where(toxicity_score(docs[text_col], model) < threshold)
