"""Tests for chaining and alignment against quadratic references, and for repeated passage detection on synthetic text."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ordersieve.llm import (
    chaining,
    passage_edges,
    passage_excerpts,
    passage_holders,
    queries,
    repeated_passages,
)
from ordersieve.llm.arrays import sizes_to_offsets
from ordersieve.llm.batches import distribute_package
from ordersieve.llm.chaining import (
    GAP_COST,
    Alignment,
    extend_core,
    align_chain,
    compute_chain_scores,
    find_collinear_chains,
)
from ordersieve.llm.passage_edges import OCCURRENCES_PER_RANGE, find_boundary_seeds
from ordersieve.llm.passage_screen import filter_candidate_chains
from ordersieve.llm.passage_seeds import PassageRule
from ordersieve.llm.repeated_passages import find_repeated_passages, remove_passages
from ordersieve.sources import storage
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.workspace import get_shared_folder
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)

PASSAGE = [f"p{n}" for n in range(200)]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def validate_and_get_coverage(spark, texts):
    """Assert that every detected passage satisfies the default rule, and return the covered word positions per document."""
    covered = defaultdict(set)
    for row in find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        copy = texts[row.doc_id][row.first_word :][: row.n_words]
        source = texts[row.source_doc_id][row.source_first_word :][: row.source_words]
        assert row.source_doc_id < row.doc_id and len(copy) == row.n_words >= 50
        assert " ".join(texts[row.doc_id])[row.start : row.end] == " ".join(copy)
        assert edit_distance(copy, source) <= row.edits <= 0.2 * row.n_words
        covered[row.doc_id].update(range(row.first_word, row.first_word + row.n_words))
    return covered


def brute_force_additional_anchors(spark, texts, rule):
    """Return the (doc ID, position, source ID, source position) anchors found with all seeds matched and no existing passages."""
    distribute_package(spark)
    documents_df = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    positions_expr = f"sequence(0, size(split(text, ' ')) - {rule.run_words})"
    anchors_df = documents_df.selectExpr(
        "doc_id",
        f"transform({positions_expr}, n -> named_struct('place', n)) AS anchors",
    )
    passages_df = create_dataframe(
        spark, [], "doc_id long, first_word long, n_words long"
    )
    rows = passage_holders.find_additional_anchors(
        documents_df, anchors_df, passages_df, rule
    ).collect()
    return sorted((row.doc_id, *anchor) for row in rows for anchor in row.anchors)


@pytest.mark.parametrize("seed", range(10))
def test_fenwick_tree_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    anchors = [
        (x, rng.choice([x, x + 7, rng.randrange(900), 50]))
        for x in sorted(rng.sample(range(900), 60))
    ]
    expected = []
    for x, y in anchors:
        predecessors = zip(anchors, expected, strict=False)
        expected.append(
            1
            + max(
                [
                    0,
                    *(
                        score - GAP_COST * (x - prev_x + y - prev_y)
                        for (prev_x, prev_y), score in predecessors
                        if prev_y < y
                    ),
                ]
            )
        )
    assert compute_chain_scores(anchors)[0] == pytest.approx(expected)
    chains = list(find_collinear_chains(anchors))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        list(positions) == sorted(set(positions))
        for chain in chains
        for positions in zip(*chain, strict=True)
    )


@pytest.mark.parametrize("seed", range(20))
def test_alignment_reports_edit_distance_of_aligned_spans(seed):
    rng = random.Random(seed)
    source = list(range(300))
    copy = [
        new_word
        for word in source
        for new_word in rng.choices([[word], [], [-1], [word, -1]], [94, 2, 2, 2])[0]
    ]
    chain = [
        (pos, word)
        for pos, word in enumerate(copy)
        if copy[pos : pos + 8] == source[word : word + 8]
    ]
    (alignment,) = align_chain(copy, source, chain[::9], 0.2)
    assert alignment.end - alignment.start > 270
    assert alignment.edits == edit_distance(
        copy[alignment.start : alignment.end],
        source[alignment.source_start : alignment.source_end],
    )


def test_reordered_words_are_pruned_before_alignment(monkeypatch):
    rng = random.Random(5)
    copy, source = (
        rng.choices(range(40), k=150) + [0, 1, 2, 3] + rng.choices(range(40), k=150)
        for _ in range(2)
    )
    monkeypatch.setattr(
        chaining, "_wavefronts", lambda *_: pytest.fail("a hopeless match was aligned")
    )
    assert (
        list(extend_core(copy, source, Alignment(150, 150, 150, 150, 0), 0.2, 50, 125))
        == []
    )


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(13, 0.4, 3), PassageRule(13, 0, 3)]
)
def test_pruning_preserves_all_alignments(monkeypatch, rule):
    rng, cases = random.Random(6), []

    def make_flank_pair(vocab_size, edit_percent):
        source = rng.choices(
            range(vocab_size),
            k=rng.randrange(rng.choice([1, rule.min_words, 2 * rule.reach])),
        )
        options_per_word = [
            [[word], [], [-1], [word, rng.randrange(vocab_size)]] for word in source
        ]
        return [
            new_word
            for options in options_per_word
            for new_word in rng.choices(
                options, [300 - 3 * edit_percent, *[edit_percent] * 3]
            )[0]
        ], source

    for vocab_size, edit_percent, _ in product(
        [3, 30, 1_000], [0, 15, 22, 30, 50], range(25)
    ):
        (prefix, source_prefix), (suffix, source_suffix) = make_flank_pair(
            vocab_size, edit_percent
        ), make_flank_pair(vocab_size, edit_percent)
        size = rng.choice([0, 5, 70])
        core = Alignment(
            len(prefix),
            len(prefix) + size,
            len(source_prefix),
            len(source_prefix) + size,
            size // 4,
        )
        cases.append(
            (
                prefix + [0] * size + suffix,
                source_prefix + [0] * size + source_suffix,
                core,
            )
        )

    def align_cases():
        return [
            list(extend_core(*case, rule.max_edit_rate, rule.min_words, rule.reach))
            for case in cases
        ]

    alignments = align_cases()
    monkeypatch.setattr(
        chaining, "_gain_bounds", lambda left, *_: np.full(len(left) + 1, 1e9)
    )
    assert alignments == align_cases() and any(alignments) and not all(alignments)


def test_single_word_run_below_min_length_is_pruned_before_alignment(monkeypatch):
    copy = [*range(1, 100), *[0] * 45, *range(100, 200)]
    source = [0] * 400
    monkeypatch.setattr(
        chaining, "_wavefronts", lambda *_: pytest.fail("a hopeless match was aligned")
    )
    assert (
        list(extend_core(copy, source, Alignment(120, 120, 200, 200, 0), 0.2, 50, 125))
        == []
    )


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(13, 0.4, 3), PassageRule(13, 0, 3)]
)
def test_candidate_filter_prunes_chains_without_losing_passages(rule):
    rng, copies, chains = random.Random(9), [], []
    # Generate synthetic copies with deliberate word substitutions, insertions and deletions.
    for vocab_size, edit_percent, _ in product(
        [3, 300], [0, 15, 22, 30, 50], range(30)
    ):
        vocabulary = [rng.getrandbits(32) for _ in range(vocab_size)]
        copy, source = (
            [rng.getrandbits(32) for _ in range(rng.choice([0, 9, 300]))]
            for _ in range(2)
        )
        anchors = []
        for _ in range(rng.randint(1, 3)):
            anchors.append((len(copy), len(source)))
            for i, word in enumerate(
                rng.choices(vocabulary, k=rng.randint(rule.seed_words, rule.min_words))
            ):
                options = [[word], [], [1], [word, 2]]
                weights = [300 - 3 * edit_percent, *[edit_percent] * 3]
                copy += (
                    [word] if i < rule.run_words else rng.choices(options, weights)[0]
                )
                source.append(word)
        positions, source_positions = zip(*anchors, strict=True)
        offset = max(source_positions[0] - chaining.MAX_GAP_WORDS, 0)
        excerpt = {
            "offset": offset,
            "excerpt": np.array(source[offset:], "<u4").tobytes(),
        }
        copies.append(copy)
        chains.append(
            [
                {
                    "source_doc_id": 0,
                    "source_places": source_positions,
                    "placings": [positions],
                    **excerpt,
                }
            ]
        )

    def align_candidates(candidate_chains):
        return [
            [
                *repeated_passages._align_chains(*case, rule),
                *repeated_passages._align_remaining_chains(*case, [], rule),
            ]
            for case in zip(copies, candidate_chains, strict=True)
        ]

    flat_words = np.concatenate(copies).astype("<u4")
    doc_offsets = sizes_to_offsets([len(copy) for copy in copies])
    filtered_chains = filter_candidate_chains(
        pa.array(chains), flat_words, doc_offsets, chaining.MAX_GAP_WORDS, rule
    ).to_pylist()
    expected = align_candidates(chains)
    assert align_candidates(filtered_chains) == expected and any(expected)
    assert filtered_chains.count([]) > expected.count([]) / 2


@pytest.mark.parametrize("most_words", [0, 40 * OCCURRENCES_PER_RANGE])
def test_boundary_seeds_are_ngrams_with_multiple_contexts_for_any_partitioning(
    spark, most_words
):
    rng = random.Random(3)
    contexts = defaultdict(set)
    occurrences = defaultdict(list)
    texts = [rng.choices("abcdefg", k=rng.randrange(60)) for _ in range(40)]
    texts += [*texts[:5], [], ["z"] * 30]
    for doc_id, words in enumerate(texts):
        padded = [doc_id, *words, doc_id]
        for pos in range(len(words) - 3):
            ngram = tuple(words[pos : pos + 4])
            contexts[ngram].add((padded[pos], padded[pos + 5]))
            occurrences[ngram].append((doc_id, pos))
    distribute_package(spark)
    seeds_df = find_boundary_seeds(
        make_documents_df(spark, enumerate(texts)), most_words, PassageRule()
    )
    expected = [
        occurrence
        for ngram in occurrences
        if len(contexts[ngram]) > 1
        for occurrence in occurrences[ngram]
    ]
    assert_rows_equal(seeds_df.select("doc_id", "place"), expected)


def test_span_repeated_within_document_is_looked_up_once_and_anchored_at_every_position(
    spark, monkeypatch
):
    rule = PassageRule()
    staged_dfs = {}
    original_stage = passage_holders.stage

    def stage_spy(df, purpose):
        staged_dfs[purpose] = original_stage(df, purpose)
        return staged_dfs[purpose]

    monkeypatch.setattr(passage_holders, "stage", stage_spy)
    distribute_package(spark)
    documents_df = make_documents_df(
        spark, [(1, ["la"] * 55), (2, ["la"] * 400)]
    ).select("doc_id", "text")
    anchors_df = spark.sql(
        "SELECT 2L AS doc_id, transform(sequence(0, 396), n -> named_struct('place', n)) AS anchors"
    )
    passages_df = create_dataframe(
        spark, [], "doc_id long, first_word long, n_words long"
    )
    (result,) = passage_holders.find_additional_anchors(
        documents_df, anchors_df, passages_df, rule
    ).collect()
    assert staged_dfs["open-stretches"].count() == rule.reach - rule.min_words + 1
    expected = {
        anchor
        for size, source_size in product(range(50, 126), range(50, 56))
        if abs(size - source_size) <= 0.2 * size
        for pos in range(401 - size)
        for anchor in [(pos, 1, 0), (pos + size - 4, 1, source_size - 4)]
    }
    assert sorted(map(tuple, result.anchors)) == sorted(expected)


def test_bundle_anchors_match_all_pairs_span_comparison(spark, no_broadcast):
    rng = random.Random(4)
    rule = PassageRule(20, 0.2, 3)
    shared_prefix = ["la"] * 12 + ["di"] * 12
    ngram_size = rule.run_words
    texts = [
        shared_prefix
        + [word for word in ["la", "di"] * 3 for _ in range(rng.randint(1, 20))]
        for _ in range(24)
    ]
    texts.append(texts[3])
    spans_by_endpoints = defaultdict(list)
    first_occurrences = {}
    for doc_id, words in enumerate(texts):
        for pos, size in product(
            range(len(words)), range(rule.min_words, rule.reach + 1)
        ):
            if len(content := tuple(words[pos : pos + size])) == size:
                is_first = first_occurrences.setdefault(content, (doc_id, pos)) == (
                    doc_id,
                    pos,
                )
                spans_by_endpoints[content[:ngram_size], content[-ngram_size:]].append(
                    (doc_id, pos, size, is_first)
                )
    expected = set()
    for spans in spans_by_endpoints.values():
        source_ids, source_starts, sizes, is_first_flags = np.array(spans).T
        for doc_id, pos, size, _ in (span for span in spans if span[0] in (1, 23, 24)):
            is_match = (
                (is_first_flags == 1)
                & (source_ids < doc_id)
                & (np.abs(sizes - size) <= 0.2 * size)
            )
            for anchor_pos, source_positions in (
                (pos, source_starts),
                (pos + size - ngram_size, source_starts + sizes - ngram_size),
            ):
                expected.update(
                    (doc_id, anchor_pos, *source)
                    for source in np.column_stack([source_ids, source_positions])[
                        is_match
                    ].tolist()
                )
    actual = brute_force_additional_anchors(spark, texts, rule)
    assert [anchor for anchor in actual if anchor[0] in (1, 23, 24)] == sorted(expected)


def test_source_matching_only_span_endpoints_gets_no_anchors(spark):
    decoy, original = (["la"] * 20 + [word] * 30 + ["la"] * 20 for word in ("di", "da"))
    anchors = brute_force_additional_anchors(
        spark, [decoy, original, replace_words(original, [35])], PassageRule()
    )
    assert {(doc_id, source_id) for doc_id, _, source_id, _ in anchors} == {(2, 1)}


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_boundary_seeds_are_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(passage_edges, "MAX_BITMAP_BITS", bits)
    distribute_package(spark)
    seeds_df = find_boundary_seeds(
        make_documents_df(
            spark, [(1, PASSAGE), (2, replace_words(PASSAGE, range(9, 200, 10)))]
        ),
        0,
        PassageRule(),
    )
    assert_rows_equal(
        seeds_df.select("doc_id", "place"), list(product([1, 2], range(0, 200, 5)))
    )


def test_excerpts_larger_than_corpus_are_shuffled_in_batches_with_same_results(
    spark, monkeypatch
):
    texts = [PASSAGE] + [
        [f"a{n}", *PASSAGE[n : n + 60], f"b{n}", *generate_words(n, 20)]
        for n in range(1, 41)
    ]
    batch_sizes = []
    original_with_excerpts = passage_excerpts._with_excerpts

    def with_excerpts_spy(chains_df, *args):
        batch_sizes.append(chains_df.count())
        return original_with_excerpts(chains_df, *args)

    monkeypatch.setattr(passage_excerpts, "_with_excerpts", with_excerpts_spy)
    monkeypatch.setattr(passage_excerpts, "MIN_PASS_WORDS", 1)
    assert validate_and_get_coverage(spark, texts) == {
        n: set(range(1, 61)) for n in range(1, 41)
    }
    assert max(batch_sizes) < 40 <= sum(batch_sizes)


def test_cleans_up_intermediate_tables_and_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_tables_and_shuffles():
        shuffle_files = {
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }
        return set(storage.glob(spark, f"{get_shared_folder(spark)}/*/_SUCCESS")), {
            name.split("_")[1] for name in shuffle_files
        }

    old_tables, old_shuffles = list_tables_and_shuffles()
    passages_df = find_repeated_passages(
        make_documents_df(spark, [(1, PASSAGE), (2, replace_words(PASSAGE, [70]))])
    )
    tables, shuffles = list_tables_and_shuffles()
    assert sorted(Path(path).parent.name[:-33] for path in tables - old_tables) == [
        "passages",
        "repeated-ids",
    ]
    assert (
        len(shuffles - old_shuffles) <= 2
    ), "only the search for repeated ids may keep its shuffles"
    assert_rows_equal(passages_df.select("doc_id", "n_words", "edits"), [(2, 200, 1)])


def test_finds_spans_of_verbatim_edited_and_reordered_repeats(spark):
    rows = [
        (100, generate_words(0, 30) + PASSAGE + generate_words(1, 30)),
        (101, ["é🛒", *PASSAGE[20:70], "end"]),
        (102, ["only", *PASSAGE[20:69], "end"]),
        (
            103,
            generate_words(3, 9)
            + replace_words(PASSAGE[:100], [25, 60])
            + ["one", "two"]
            + PASSAGE[100:150]
            + PASSAGE[153:],
        ),
        (104, [word.upper() for word in PASSAGE[100:] + PASSAGE[:100]]),
        (
            105,
            generate_words(5, 30_000)
            + PASSAGE[:60]
            + generate_words(6, 90)
            + PASSAGE[140:],
        ),
        (106, generate_words(7, 80) * 3),
    ]
    passages = find_repeated_passages(
        make_documents_df(
            spark, make_edge_case_rows() + rows + rows[1:2] + [(None, PASSAGE)]
        )
    ).collect()
    assert sorted(
        (row.doc_id, row.first_word, row.n_words, row.source_first_word, row.edits)
        for row in passages
    ) == [
        (101, 1, 50, 50, 0),
        (103, 9, 199, 30, 7),
        (104, 0, 100, 130, 0),
        (104, 100, 100, 30, 0),
        (105, 30_000, 60, 30, 0),
        (105, 30_150, 60, 170, 0),
    ]
    assert {row.source_doc_id for row in passages} == {100}
    assert [(row.start, row.end) for row in passages if row.doc_id == 101] == [
        (3, 3 + len(" ".join(PASSAGE[20:70])))
    ]


def test_common_passage_links_to_first_full_occurrence_despite_earlier_partial_match(
    spark, no_broadcast
):
    rows = [(0, PASSAGE[:30])] + [
        (n, [f"a{n}"] * 5 + PASSAGE[:55] + [f"b{n}"]) for n in range(1, 400)
    ]
    passages_df = find_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(
        passages_df.select("doc_id", "source_doc_id", "n_words"),
        [(n, 1, 55) for n in range(2, 400)],
    )


def test_copies_of_periodic_text_are_fully_removed(spark):
    texts = {
        period: [f"r{period}x{n % period}" for n in range(1_500)]
        for period in (1, 2, 3, 7, 12, 40)
    }
    documents_df = make_documents_df(
        spark,
        [*texts.items(), *[(100 + period, text) for period, text in texts.items()]],
    )
    deduplicated_rows = remove_passages(
        documents_df, find_repeated_passages(documents_df)
    ).collect()
    assert {row.doc_id: row.text.split() for row in deduplicated_rows} == texts | {
        100 + period: [] for period in texts
    }


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(min_words=13, seed_words=3)]
)
def test_finds_all_verbatim_repeats_despite_earlier_seed_occurrences(
    spark, no_broadcast, rule
):
    rng, size = random.Random(8), rule.min_words
    phrases = [generate_words(seed, rng.randint(1, size // 2)) for seed in range(5)]
    texts = [
        *phrases,
        ["é🛒"] * (size - 1),
        ["é🛒"] * size,
        ["new", *["é🛒"] * (7 * size + 3)],
    ]
    texts += [sum(rng.choices(phrases, k=rng.randint(1, 14)), []) for _ in range(150)]
    covered, first_doc_ids = defaultdict(set), {}
    for row in find_repeated_passages(
        make_documents_df(spark, enumerate(texts)), rule
    ).collect():
        copy = texts[row.doc_id][row.first_word :][: row.n_words]
        source = texts[row.source_doc_id][row.source_first_word :][: row.source_words]
        assert row.source_doc_id < row.doc_id and len(copy) == row.n_words >= size
        assert " ".join(texts[row.doc_id])[row.start : row.end] == " ".join(copy)
        assert (
            edit_distance(copy, source) <= row.edits <= rule.max_edit_rate * row.n_words
        )
        covered[row.doc_id].update(range(row.first_word, row.first_word + row.n_words))
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - size + 1):
            if (
                first_doc_ids.setdefault(tuple(words[pos : pos + size]), doc_id)
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(pos, pos + size)), (doc_id, pos)


def test_finds_passages_up_to_max_edit_rate_regardless_of_edit_positions(spark):
    rng = random.Random(2)
    texts = []
    expected_coverage = {}
    cases = [(50, [2]), (50, range(1, 41, 4)), (50, range(20, 30))]
    for size, edit_percent in product([50, 60, 100, 200], [5, 10, 15, 20]):
        num_edits = size * edit_percent // 100
        cases += [
            (size, [(2 * n + 1) * size // (2 * num_edits) for n in range(num_edits)])
        ]
        cases += [(size, rng.sample(range(1, size - 1), num_edits)) for _ in range(10)]
    # Generate synthetic copies with deliberate word substitutions, insertions and deletions.
    for case_id, ((size, edit_positions), edit_type) in enumerate(
        product(cases, ["changed", "added", "left out"])
    ):
        copy = [f"c{case_id}x{n}" for n in range(size)]
        originals = {
            n: {"changed": ["old"], "added": [], "left out": ["old", copy[n]]}[
                edit_type
            ]
            for n in edit_positions
        }
        source = [
            source_word
            for n, word in enumerate(copy)
            for source_word in originals.get(n, [word])
        ]
        for words in (source, copy):
            texts.append([f"a{len(texts)}"] * 30 + words + [f"b{len(texts)}"] * 30)
        unedited_windows = [
            range(n, n + 4)
            for n in range(size - 3)
            if set(edit_positions).isdisjoint(range(n, n + 4))
        ]
        expected_coverage[len(texts) - 1] = {
            30 + n for window in unedited_windows for n in window
        }
    covered = validate_and_get_coverage(spark, texts)
    assert set(covered) == set(expected_coverage)
    assert all(
        covered[doc_id] >= positions for doc_id, positions in expected_coverage.items()
    )


def test_edited_copy_matches_full_passage_despite_earlier_partial_matches(
    spark, no_broadcast
):
    short_passage = PASSAGE[:70]
    long_passage = [f"q{n}" for n in range(230)]
    texts = [
        short_passage[:49],
        short_passage[21:],
        short_passage,
        replace_words(short_passage, [35]),
    ]
    texts += [
        long_passage[:200],
        long_passage[195:],
        long_passage,
        replace_words(long_passage, [205]),
    ]
    original = PASSAGE[100:170]
    decoys = [
        original[:10] + [f"d{decoy_id}x{n}" for n in range(50)] + original[60:]
        for decoy_id in range(40)
    ]
    texts += [
        *decoys,
        original[:49],
        original[21:],
        original,
        replace_words(original, range(5, 65, 5)),
    ]
    covered = validate_and_get_coverage(spark, texts)
    assert covered == {
        3: set(range(70)),
        6: set(range(200)),
        7: set(range(230)),
        51: set(range(70)),
    }


def test_removes_overlapping_passages_and_preserves_other_text(spark):
    documents_df = make_documents_df(
        spark, [(1, "ab🛒defghij"), (2, "all"), (3, None), (None, "as it is")]
    )
    spans = [(1, 1, 5), (1, 2, 3), (1, 4, 6), (1, 8, 9), (2, 0, 3)]
    result_df = remove_passages(
        documents_df,
        create_dataframe(spark, spans, "doc_id long, start long, end long"),
    )
    assert result_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        [(1, "aghj"), (2, ""), (3, None), (None, "as it is")],
    )


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_covers_every_50_word_window_seen_in_earlier_document(spark, small_dir):
    documents = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    texts = {doc_id: text.encode().lower().split() for doc_id, text in documents}
    covered = defaultdict(set)
    first_doc_ids = {}
    repeat_count = 0
    for row in queries.repeated_passages(spark, small_dir).collect():
        covered[row.doc_id].update(range(row.first_word, row.first_word + row.n_words))
        copy = texts[row.doc_id][row.first_word :]
        source = texts[row.source_doc_id][row.source_first_word :]
        if row.n_words < 300:
            assert (
                edit_distance(copy[: row.n_words], source[: row.source_words])
                <= row.edits
                <= 0.2 * row.n_words
            )
    for doc_id, words in texts.items():
        for pos in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
                < doc_id
            ):
                repeat_count += 1
                assert covered[doc_id].issuperset(range(pos, pos + 50)), (doc_id, pos)
    assert repeat_count
