import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from footfall.llm.components import find_connected_components
from footfall.llm.golay import compute_lsh_keys, find_nearby_codewords
from footfall.llm.simhash import fingerprint, group_fingerprints, find_near_duplicates
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def bit_by_bit(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_simhash_clusters(fingerprints, max_distance=4):
    unvisited = sorted(fingerprints, key=lambda row: (row[0] is None, row[0] or 0))
    while unvisited:
        cluster = [unvisited.pop(0)]
        for _, bits in cluster:
            neighbours = [
                row
                for row in unvisited
                if ((row[1] ^ bits) % 2**64).bit_count() <= max_distance
            ]
            unvisited = [row for row in unvisited if row not in neighbours]
            cluster += neighbours
        yield from ((*row, cluster[0][0]) for row in cluster)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    texts = [
        "",
        " \n",
        "One",
        "a b c",
        "a b c d e",
        "É É é x y z",
        "a b " * 9,
        LONG_TEXT,
    ]
    assert [fingerprint(text.encode(), 4) for text in texts] == list(
        map(bit_by_bit, texts)
    )


def test_23_bit_words_have_one_or_six_nearby_codewords():
    codewords = find_nearby_codewords(np.arange(0, 2**23, 37))
    assert (
        set((codewords >= 0).sum(axis=1)) == {1, 6}
        and len(set(codewords[:, 0])) == 4096
    )


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_max_hamming_distance_share_lsh_key(distance):
    flip_masks = [
        signed(sum(1 << b for b in bits))
        for bits in itertools.combinations(range(64), distance)
    ]
    rng = np.random.default_rng(distance)
    for mask_batch in np.array_split(
        np.array(flip_masks), len(flip_masks) // 20_000 + 1
    ):
        fingerprints = rng.integers(-(2**63), 2**63, len(mask_batch))
        keys = np.sort(
            np.hstack(
                [
                    compute_lsh_keys(fingerprints),
                    compute_lsh_keys(fingerprints ^ mask_batch),
                ]
            )
        )
        assert ((keys[:, 1:] == keys[:, :-1]) & (keys[:, 1:] >= 0)).any(axis=1).all()


def test_random_fingerprints_have_low_lsh_collision_rate():
    keys = compute_lsh_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 50_000))
    _, bucket_sizes = np.unique(keys[keys >= 0], return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 50_000**2 < 1e-6


@pytest.mark.parametrize("bucket_rows, max_distance", [(4096, 4), (8, 4), (4096, 2)])
def test_clusters_match_brute_force(table, bucket_rows, max_distance):
    rng, values = random.Random(3), []
    for _ in range(600):
        value = rng.choice(values[:2] + values[-3:] + [rng.getrandbits(64)])
        values.append(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    fingerprints = list(zip(rng.sample(range(9999), 600), map(signed, values)))
    clusters_df = group_fingerprints(
        table(fingerprints, "doc_id long, fingerprint long"), max_distance, bucket_rows
    )
    assert_same_rows(
        clusters_df, reference_simhash_clusters(fingerprints, max_distance)
    )


def test_long_shuffled_chain_forms_one_connected_component(table):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)] + [
        (501, 500)
    ]
    components_df = find_connected_components(table(edges, "node long, other long"))
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 200)] + [(501, 500)]
    )


def test_clusters_edited_text_with_original(table):
    text = generate_text(1, 3000)
    docs = [(9, text), (4, f"{text} and a little more"), (2, generate_text(2, 3000))]
    assert collect_sorted_rows(
        find_near_duplicates(table(docs)), "doc_id", "component_id"
    ) == [(2, 2), (4, 4), (9, 4)]


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    fingerprints = [
        (doc_id, bit_by_bit(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        find_near_duplicates(odd_docs), reference_simhash_clusters(fingerprints)
    )
    assert find_near_duplicates(odd_docs.limit(0)).isEmpty()


def test_rejects_unsupported_max_distance(table):
    with pytest.raises(ValueError, match="max_distance"):
        group_fingerprints(table([], "doc_id long, fingerprint long"), 5)
