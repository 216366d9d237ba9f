"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.samples import (
    deduplicate_by_id,
    documents,
    replace_words,
    given,
    make_edge_case_rows,
    generate_text,
)
from tillroll.llm import near_duplicates
from tillroll.llm.minhash import Similarity
from tillroll.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from tillroll.llm.queries import near_duplicate_classes
from tillroll.llm.shared_keys import MESSENGER, PASSENGER, UNKNOWN, RoleAssigner

BIGRAM_SIMILARITY = Similarity(shingle_words=2)


def shingles(text, size):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_clusters(texts, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(left & right)
            if 0.8 * len(left) <= len(right) <= 1.25 * len(left)
            else 0
        )
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_query_matches_brute_force_clusters(spark, typical_dir):
    expected = brute_force_clusters(dict(given("documents", "doc_id", "text")), 2)
    actual = collect_sorted_rows(near_duplicate_classes(spark, typical_dir))
    assert actual == [(*row, row[0] == row[2]) for row in expected]


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    texts = [
        make_numbered_words(0, 14),
        make_numbered_words(0, 12),
        make_numbered_words(100, 114),
        make_numbered_words(100, 111),
    ]
    texts += ["One Two", "one\ttwo ", "ÉA", "éa"]
    texts += [make_numbered_words(start, start + 100) for start in range(200, 280, 8)]
    rows = [
        *make_edge_case_rows(),
        (99, replace_words(generate_text(1, 200_000), 1, 500)),
        *enumerate(texts, start=100),
    ]
    actual = collect_sorted_rows(find_duplicate_clusters(documents(spark, rows)))
    assert actual == brute_force_clusters(deduplicate_by_id(rows), 5)
    components = [row[2] for row in actual if 100 <= row[0] < 108]
    assert components == [100, 100, 102, 103, 104, 104, 106, 107]


def test_clusters_copies_connected_only_through_original(spark):
    # Most pairs of copies fall just below the similarity threshold, and the original has a high id
    # so that id ordering does not favour it.
    original = generate_text(5, 3000)
    texts = {seed: replace_words(original, seed, 92) for seed in range(60)} | {
        999: original
    }
    texts |= {
        100 + seed: replace_words(generate_text(6, 3000), seed, 92)
        for seed in range(20)
    }
    actual = collect_sorted_rows(
        find_duplicate_clusters(
            documents(spark, list(texts.items())), BIGRAM_SIMILARITY, tile_nodes=8
        )
    )
    assert actual == brute_force_clusters(texts, 2)
    assert len({row[2] for row in actual}) == 21


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch, salted_keys):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, texts, similarity):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    original = generate_text(7, 150)
    rows = [(seed, replace_words(original, seed, seed % 3)) for seed in range(3000)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (-1, None), (-2, None)]), BIGRAM_SIMILARITY
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "kept")) == [
        (-2, "extra"),
        (-1, "extra"),
        (0, "extra"),
    ]
    assert sum(pair_counts) < 2 * len(rows)
    assert sum(map(bool, salted_keys)) >= 4


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(bits=4, chunks=15, chunk_hashes=8, chunk_errors=2)],
)
def test_signatures_within_max_distance_always_share_a_key(similarity):
    sketch = similarity.unpack(
        pa.array(similarity.sketch(pa.array([generate_text(1, 50)]))["sketch"])
    )
    rng = np.random.default_rng(0)
    for _ in range(200):
        # Worst case: all but one of the chunks exceed the error limit by one.
        errors = np.full(similarity.chunks, similarity.chunk_errors + 1)
        errors[rng.integers(similarity.chunks)] -= 1
        perturbed = sketch.copy()
        for chunk, count in enumerate(errors):
            for position in rng.choice(
                similarity.chunk_hashes, count, replace=False
            ).tolist():
                flip_mask = int(rng.integers(1, 2**similarity.bits))
                perturbed[0, chunk] ^= flip_mask << (similarity.bits * position)
        assert similarity.distances(sketch, perturbed) == [similarity.max_distance]
        assert (similarity.keys(sketch) == similarity.keys(perturbed)).sum() == 1


def test_distances_estimate_similarity_without_false_negatives():
    starts = [1000 * i + shift for i in range(1000) for shift in (0, 10)]
    texts = [make_numbered_words(start, start + 91) for start in starts]
    sketches = BIGRAM_SIMILARITY.unpack(
        pa.array(BIGRAM_SIMILARITY.sketch(pa.array(texts))["sketch"])
    )
    distances = BIGRAM_SIMILARITY.distances(sketches[::2], sketches[1::2])
    assert distances.mean() == pytest.approx(132 * 0.2, abs=0.6)
    assert distances.std() == pytest.approx((132 * 0.2 * 0.8) ** 0.5, abs=0.4)
    assert BIGRAM_SIMILARITY.may_link(sketches[::2], sketches[1::2]).all()
    assert not BIGRAM_SIMILARITY.may_link(sketches[:-2], sketches[2:]).any()


def test_rejects_threshold_with_excessive_miss_rate():
    assert Similarity().miss_rate < 0.0003
    with pytest.raises(ValueError, match="missed"):
        Similarity(percent=60)


def test_assigns_one_representative_per_hot_key_per_task():
    assign_roles = RoleAssigner()
    assert sorted(assign_roles(np.array([7, 1, 7, 7]))) == [
        UNKNOWN,
        MESSENGER,
        PASSENGER,
        PASSENGER,
    ]
    assert assign_roles(np.array([7, 1])).tolist() == [PASSENGER, UNKNOWN]
