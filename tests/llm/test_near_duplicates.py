"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    random_text,
    supplied,
    with_conflicting_columns,
    words,
)
from tests.support import values
from tillworks.llm import jobs, packed
from tillworks.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillworks.llm.prefix_tree import PrefixTree

COLUMNS = "doc_id", "n_shingles", "component_id"


def reference_component_labels(
    sets: list[set], percent: int, labels: list[int]
) -> list[int]:
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if min_size and 100 * min_size >= percent * max_size:
            if 100 * len(left & right) >= percent * len(left | right):
                pair_labels = labels[i], labels[j]
                labels = [
                    min(pair_labels) if label in pair_labels else label
                    for label in labels
                ]
    return labels


def reference_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    return [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in map(words, texts)
    ]


def reference_duplicate_groups(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    sets = reference_shingle_sets(texts, width)
    roots = reference_component_labels(sets, percent, list(range(len(sets))))
    return [
        (i, len(shingles), root) for i, (shingles, root) in enumerate(zip(sets, roots))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 8), min_size=1),
            st.integers(0, 1),
            st.integers(0, 30),
        ),
        min_size=1,
        max_size=14,
    ),
    st.sampled_from([30, 50, 75, 90, 100]),
)
def test_prefix_tree_components_match_reference(rows, percent):
    sorted_sets = [
        np.array([item << 60 for item in sorted(items)], np.uint64)
        for items, _, _ in rows
    ]
    full_sets = [
        items | {-1 - i} if extra else items for i, (items, extra, _) in enumerate(rows)
    ]
    labels = [label for *_, label in rows]
    tree = PrefixTree(sorted_sets, np.array([len(items) for items in full_sets]))
    assert tree.connect(
        np.array(labels), percent
    ).tolist() == reference_component_labels(full_sets, percent, labels)


def test_matches_reference_on_supplied_documents(spark, data_dir):
    rows = sorted(supplied(data_dir, "documents"), key=lambda row: row["doc_id"])
    result = jobs.document_near_duplicates(spark, str(data_dir / "sf0.01"))
    assert values(result, *COLUMNS) == reference_duplicate_groups(
        [row["text"] for row in rows], 3, 90
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate synthetic near-duplicates by applying a few word edits to earlier texts."""
    rng = random.Random(seed)
    texts = [random_text(rng, length) for length in (30, 70, 90)]
    for _ in range(200):
        tokens = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = random_text(
                rng, rng.randrange(2)
            ).split()
        texts.append(" ".join(tokens))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, percent, part_sets", [(3, 90, 4), (5, 80, 256), (1, 85, 8)]
)
def test_groups_chained_near_duplicates(spark, side_by_side, width, percent, part_sets):
    side_by_side(partial(group_drifting_copies, spark), width, percent, part_sets)


def group_drifting_copies(spark, width: int, percent: int, part_sets: int) -> None:
    texts = generate_near_duplicates(percent)
    expected = reference_duplicate_groups(texts, width, percent)
    assert 3 < len({root for *_, root in expected}) < 150
    result = find_near_duplicate_groups(
        documents(spark, texts), width, percent, part_sets
    )
    assert values(result, *COLUMNS) == expected


def test_finds_all_similar_pairs_with_relay_routing(spark, monkeypatch):
    monkeypatch.setattr(packed, "SHARD_KEYS", 700)
    monkeypatch.setattr(packed, "MAX_PIECES", 3)
    texts = generate_near_duplicates(0)
    sets = reference_shingle_sets(texts, 3)
    expected = []
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        union_size = len(left | right)
        if (
            sets.index(left) == i
            and sets.index(right) in (i, j)
            and 10 * overlap >= 9 * union_size
        ):
            expected.append((i, j, overlap, union_size))
    result = find_similar_pairs(
        documents(spark, [*texts, None, (None, texts[0])]), 3, 90, part_sets=16
    )
    assert values(result, *result.columns) == expected
    assert packed.Route.for_keys(spark, len(words(" ".join(texts)))).relays == 2


def test_deduplication_handles_edge_cases(spark):
    long_text = random_text(random.Random(0), 300_000)
    short_text = "a b c d e f g h i j k l"
    texts = [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hi\t",
        "hi there",
        "HI  there",
        "É",
        "é",
        "x x x x x",
    ]
    texts += [
        "x x x",
        short_text,
        short_text[:-2],
        "z " + short_text[2:-2],
        long_text,
        long_text + " more",
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*texts, (5, "hi\t"), (4, "Hi"), (None, "hi")])
    )
    expected = reference_duplicate_groups(texts, 3, 90)
    assert [root for *_, root in expected[12:]] == [12, 12, 14, 15, 15]
    with_duplicates = sorted([*expected, expected[4], expected[5]])
    assert values(find_near_duplicate_groups(corpus, 3, 90), *COLUMNS) == [
        (None, 1, None),
        *with_duplicates,
    ]
    deduplicated_df = drop_near_duplicates(corpus, 3, 90)
    assert deduplicated_df.columns == corpus.columns
    assert values(deduplicated_df, "doc_id") == sorted({root for *_, root in expected})


def test_handles_empty_corpus(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
