"""Join each query document to only the source excerpts needed to align its chains."""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import to_binary_array
from ordersieve.llm.batches import (
    map_batches_to_rows,
    split_batches,
    make_vectorised_udf,
)
from ordersieve.llm.chaining import MAX_GAP_WORDS
from ordersieve.llm.corpus import filter_by_ids
from ordersieve.llm.passage_screen import filter_candidate_chains
from ordersieve.llm.passage_seeds import PassageRule, tokenize_passages
from ordersieve.operators.lookup import LookupJoin
from ordersieve.settings import get_shuffle_partitions
from ordersieve.sources.workspace import stage

# Word hashes are truncated to this many bytes for alignment.
WORD_BYTES = 4
# Minimum shuffle budget per pass, in excerpt words, regardless of corpus size.
MIN_PASS_WORDS = 1 << 24


def max_alignment_margin(rule: PassageRule) -> int:
    """Return the maximum number of words an alignment can extend beyond its chain."""
    return max(rule.reach, MAX_GAP_WORDS)


def map_excerpts(
    chains: DataFrame,
    texts: DataFrame,
    margin: int,
    max_words: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each query document's ``doc_id``, ``text`` and ``chains``, and stage the result.

    ``chains`` should already be staged. Excerpts overlap and can be much larger than the corpus in total, so
    documents are processed in passes that each shuffle at most about ``max_words`` excerpt words.
    """
    excerpt_size = (
        F.array_max("source_places") - F.array_min("source_places") + 2 * margin
    )
    n_passes = (chains.agg(F.sum(excerpt_size)).first()[0] or 0) // max(
        max_words, MIN_PASS_WORDS
    ) + 1

    def run_pass(pass_idx: int) -> DataFrame:
        pass_chains = chains.filter(F.pmod(F.xxhash64("doc_id"), n_passes) == pass_idx)
        query_texts = filter_by_ids(texts, pass_chains.select("doc_id").distinct())
        return stage(
            transform(
                query_texts.join(_with_excerpts(pass_chains, texts, margin), "doc_id")
            ),
            "excerpt-pass",
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(n_passes)))


def find_unalignable_pairs(
    chains: DataFrame, texts: DataFrame, max_words: int, rule: PassageRule
) -> DataFrame:
    """Return the ``(doc_id, source_doc_id)`` pairs that cannot share a passage between their chains' endpoints."""
    margin = max_alignment_margin(rule)

    def iter_rejected_pairs(input_batch: pa.RecordBatch) -> Iterator[tuple]:
        for batch in split_batches([input_batch], "text"):
            words = tokenize_passages(batch["text"])
            candidate_chains = filter_candidate_chains(
                batch["chains"],
                words.hashes().astype(f"<u{WORD_BYTES}"),
                words.bounds,
                margin,
                rule,
            )
            for doc_id, *chain_lists in zip(
                batch["doc_id"].to_pylist(),
                batch["chains"],
                candidate_chains,
                strict=True,
            ):
                all_sources, candidate_sources = (
                    set(doc_chains.values.field("source_doc_id").to_pylist())
                    for doc_chains in chain_lists
                )
                yield from (
                    (doc_id, source) for source in all_sources - candidate_sources
                )

    def find_rejected_pairs(df: DataFrame) -> DataFrame:
        return map_batches_to_rows(
            df, iter_rejected_pairs, "doc_id long, source_doc_id long"
        )

    return map_excerpts(chains, texts, margin, max_words, find_rejected_pairs)


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Group ``chains`` by document, adding to each the source ``excerpt`` needed for alignment and its word ``offset``."""

    def pack_word_hashes(batch: pa.Array) -> pa.Array:
        words = tokenize_passages(batch)
        return to_binary_array(words.hashes().astype(f"<u{WORD_BYTES}"), words.bounds)

    sources = filter_by_ids(texts, chains.select("source_doc_id").distinct()).select(
        F.col("doc_id").alias("source_doc_id"),
        make_vectorised_udf(pack_word_hashes, "binary")(F.col("text")).alias("words"),
    )
    offset = F.greatest(F.array_min("source_places") - margin, F.lit(0))
    excerpt_size = F.array_max("source_places") + margin - offset
    excerpt = F.substring("words", offset * WORD_BYTES + 1, excerpt_size * WORD_BYTES)
    chain = F.struct(
        "source_doc_id",
        "source_places",
        "placings",
        offset.alias("offset"),
        excerpt.alias("excerpt"),
    )
    return (
        LookupJoin.shuffled(chains, "source_doc_id")
        .join(chains, sources, "inner", spread_by="doc_id")
        .select("doc_id", chain.alias("chain"))
        # Small rows can be expensive to align, so Spark must not coalesce the partitions.
        .repartition(get_shuffle_partitions(chains.sparkSession), "doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("chain").alias("chains"))
    )
