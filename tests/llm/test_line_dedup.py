"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
import unicodedata
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlsight.llm import arrays, line_buckets, line_dedup
from crawlsight.llm.edit_distance import (
    EditDistanceFilter,
    are_similar,
    edit_distances,
    which_are_similar,
)
from crawlsight.llm.folding import normalize_character
from crawlsight.llm.line_dedup import deduplicate_lines, simhash, table_masks
from crawlsight.llm.line_keys import flatten_code_points, word_blocking_keys
from tests.comparing import assert_same_rows
from tests.llm.brute_force import components, id_order
from tests.llm.corpora import documents, replace_random_words, random_text


def edit_distance(one: str, other: str) -> int:
    code_points = np.array(list(map(ord, other)))
    positions = np.arange(len(other) + 1)
    row = positions
    for code_point in map(ord, one):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != code_point))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


@cache
def is_near_copy(one: str, other: str) -> bool:
    max_edits = max(len(one), len(other)) // 5
    return (
        abs(len(one) - len(other)) <= max_edits
        and edit_distance(one, other) <= max_edits
    )


def normalise_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def expected_rows(rows: list[tuple]) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(normalise_line(line), (doc_id, text, line_number))
    lines = [line for line in first_seen if line]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_near_copy(lines[a], lines[b])
    ]
    assert len(pairs) > 20
    representatives = {
        first_seen[lines[min(group)]] for group in components(len(lines), pairs)
    }
    results = []
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained = [
            line
            for n, line in enumerate(doc_lines)
            if (doc_id, text, n) in representatives or not normalise_line(line)
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained),
                len(doc_lines),
                len(doc_lines) - len(retained),
            )
        )
    return results


@pytest.mark.parametrize(("table_distance", "reach"), [(3, 32), (6, 1)])
def test_keeps_one_line_per_duplicate_group(
    cluster, monkeypatch, table_distance, reach
):
    monkeypatch.setattr(line_dedup, "_REACH", reach)
    monkeypatch.setattr(line_dedup, "_CHUNK_ENTRIES", 7)
    rng = random.Random(4)
    bases = [random_text(rng, 25) for _ in range(3)]
    # Shuffling the words gives the same fingerprint without creating a near-duplicate.
    bases += [" ".join(rng.sample(bases[0].split(), 25)) for _ in range(2)]
    lines = [
        replace_random_words(rng, rng.choice(bases), rng.randint(0, 2))
        for _ in range(150)
    ]
    lines += [
        *(random_text(rng, 6) for _ in range(30)),
        "Terms: apply!",
        "terms  APPLY",
        "",
        "***",
    ] * 2
    rng.shuffle(lines)
    rows = [
        (-start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    long_line = random_text(rng, 30_000)
    rows += [
        (1, None),
        (2, ""),
        (None, f"{bases[1]}\nown"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [(4, f"{long_line}\n{long_line}"), (5, "ab\n" * 20_000)]
    actual_df = deduplicate_lines(
        documents(cluster, rows), table_distance=table_distance
    )
    assert_same_rows(actual_df, expected_rows(rows))


def test_removes_near_duplicates_of_any_length(cluster):
    # The lines and their misspellings are synthetic.
    rng, rows = random.Random(6), []
    for n_words in (1, 2, 3, 5, 8, 12, 20, 31, 50):
        lines = [random_text(rng, n_words) for _ in range(5)]
        pos = rng.randrange(len(lines[0]))
        variants = [
            f"{lines[0][:pos]}x{lines[0][pos + 1 :]}",
            replace_random_words(rng, lines[1], 1),
            f"{random_text(rng, 1)} {lines[2]}",
            lines[3].rpartition(" ")[0],
            replace_random_words(rng, lines[4], n_words // 6),
        ]
        rows += [(n_words, "\n".join(lines)), (100 + n_words, "\n".join(variants))]
    assert_same_rows(deduplicate_lines(documents(cluster, rows)), expected_rows(rows))


def test_shared_passage_does_not_materialise_a_row_per_key_or_pair(
    cluster, monkeypatch
):
    row_counts = []
    original_stored = line_dedup.stored

    def stored_spy(df):
        df = original_stored(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    # Disable the first pass so that every edge must be found in the tiles, over several rounds.
    monkeypatch.setattr(line_dedup, "_REACH", 0)
    monkeypatch.setattr(line_dedup, "_CHUNK_ENTRIES", 100)
    monkeypatch.setattr(line_dedup, "_MIN_TURN_ENTRIES", 1_800, raising=False)
    rng = random.Random(9)
    passage = random_text(rng, 14)
    lines = [
        f"{random_text(rng, 3)} {passage} {random_text(rng, 5)}" for _ in range(120)
    ]
    lines += [replace_random_words(rng, line, 2) for line in lines[:40]]
    rows = list(enumerate(lines))
    assert_same_rows(deduplicate_lines(documents(cluster, rows)), expected_rows(rows))
    assert max(row_counts) < 12 * len(lines)


def test_lines_sharing_only_a_passage_are_not_compared_in_both_passes():
    rng = random.Random(11)
    passages = [random_text(rng, 25) for _ in range(100)]
    lines = pa.array(
        [f"{passage} {random_text(rng, 25)}" for passage in passages for _ in range(2)]
    )
    entries = np.zeros(len(lines), line_buckets.ENTRY_DTYPE)
    entries["line"] = entries["component"] = np.arange(len(lines))
    entries["bucket"] = entries["line"] // 2 * 2
    entries["traits"] = line_buckets.compute_line_features(lines, simhash(lines))
    sorted_entries, neighbours, is_resolved = line_buckets.find_nearest_neighbours(
        entries, 32, 100, 0.8
    )
    assert (neighbours >= 0).sum() < 10
    assert (~is_resolved).sum() > 100
    assert (line_buckets.candidate_mask(sorted_entries, 100, 0.8) == ~is_resolved).all()


def test_only_unchecked_pairs_remain_candidates_after_neighbour_pass():
    rng = random.Random(16)
    bases = [random_text(rng, 60) for _ in range(40)]
    sizes = np.tile([2, 3], 20)
    lines = pa.array(
        [replace_random_words(rng, bases[n], 1) for n in arrays.parent_indices(sizes)]
    )
    entries = np.zeros(len(lines), line_buckets.ENTRY_DTYPE)
    entries["line"] = entries["component"] = np.arange(len(lines))
    entries["bucket"] = 2 * arrays.parent_indices(sizes)
    entries["traits"] = line_buckets.compute_line_features(lines, simhash(lines))
    _, neighbours, is_resolved = line_buckets.find_nearest_neighbours(
        entries, 32, 100, 0.8
    )
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    assert np.add.reduceat(neighbours >= 0, starts).tolist() == [1, 2] * 20
    assert np.add.reduceat(~is_resolved, starts).tolist() == [0, 2] * 20


@pytest.mark.parametrize("min_similarity", [0.0, 0.5, 0.8, 0.95, 1.0])
def test_length_filter_keeps_all_lines_with_compatible_lengths(min_similarity):
    longer = np.arange(1, 100_000)
    shorter = np.maximum(longer - (longer * (1 - min_similarity) + 1e-9).astype(int), 1)
    classes = line_buckets.length_classes(np.append(longer, shorter))
    assert line_buckets.has_length_compatible_neighbour(
        np.tile(4 * longer, 2), classes, min_similarity
    ).all()


def test_length_filter_drops_lines_without_a_compatible_neighbour():
    classes = line_buckets.length_classes(np.array([50, 100, 120, 200, 200]))
    actual = line_buckets.has_length_compatible_neighbour(
        np.array([4, 4, 4, 4, 8]), classes, 0.8
    )
    assert actual.tolist() == [False, True, True, False, False]


@pytest.mark.parametrize("n_pairs", [20, 100])
@pytest.mark.parametrize(("length", "rate"), [(2, 0.5), (200, 0.002), (500, 0.3)])
def test_edit_distances_are_exact_up_to_their_limits(n_pairs, length, rate):
    rng, pairs = random.Random(17), []
    for _ in range(n_pairs):
        base = "".join(rng.choices("abcé ", k=rng.randint(0, length)))
        edited = (
            rng.choice("ab ") * rng.randint(0, 2) if rng.random() < rate else c
            for c in base
        )
        n_removed, n_added = (
            rng.randint(0, int(length * rate)) * rng.randint(0, 1) for _ in range(2)
        )
        pairs.append(rng.sample([base, "".join(edited)[n_removed:] + "x" * n_added], 2))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    for limits in (
        distances + 3,
        distances,
        np.maximum(distances - 1, 0),
        distances // 2,
    ):
        actual = edit_distances(*zip(*pairs), limits)
        assert (
            np.minimum(actual, limits + 1) == np.minimum(distances, limits + 1)
        ).all()


def test_keeps_line_with_lowest_doc_id_across_int64_range(cluster):
    rng = random.Random(18)
    ids = [-(2**63), -256, -1, 0, 255, 256, 2**63 - 1, None]
    lines = [random_text(rng, 30) for _ in range(len(ids) + 1)]
    rows = [(doc_id, f"{lines[n]} too\n{lines[n + 1]}") for n, doc_id in enumerate(ids)]
    expected = [(*rows[0], 2, 0), *((*row, 2, 1) for row in zip(ids[1:], lines[2:]))]
    assert_same_rows(deduplicate_lines(documents(cluster, rows[::-1])), expected)


@pytest.mark.parametrize("lines", [[], ["a", "b"]])
def test_simhash_is_zero_for_lines_without_ngrams(lines):
    assert simhash(pa.array(lines, pa.string())).tolist() == [[0] * 4] * len(lines)


def test_most_lightly_edited_lines_skip_exact_comparison(monkeypatch):
    compared_pairs = []

    def similarity_spy(pairs, min_similarity):
        compared_pairs.extend(pairs)
        return which_are_similar(compared_pairs, min_similarity)

    monkeypatch.setattr(line_buckets, "which_are_similar", similarity_spy)
    rng = random.Random(12)
    lines = [random_text(rng, 80) for _ in range(500)]
    variants = [replace_random_words(rng, line, 2) for line in lines]
    assert line_buckets.near_duplicate_mask(
        pa.array(lines), pa.array(variants), 0.8
    ).all()
    assert len(compared_pairs) < 100


@pytest.mark.parametrize("letters", ["ab ", "abcdefghij ", "aéèĩ一丁伀𐐨 "])
def test_greedy_check_never_underestimates_edit_distance(letters):
    rng, pairs = random.Random(13), []
    for length in range(300):
        base, rate = "".join(rng.choices(letters, k=length)), rng.random() ** 4
        edited = (
            rng.choice(letters) * rng.randint(0, 2) if rng.random() < rate else c
            for c in base
        )
        pairs.append((base, "".join(edited)))
    left_lines, right_lines = map(pa.array, zip(*pairs))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert not line_buckets.greedy_within_distance(
        left_lines, right_lines, distances - 1
    ).any()
    expected = [5 * n <= max(map(len, pair)) for n, pair in zip(distances, pairs)]
    assert (
        line_buckets.near_duplicate_mask(left_lines, right_lines, 0.8).tolist()
        == expected
    )


def test_every_character_is_normalised():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    texts = ["", all_chars, "\n", " İK — ẞȺ!\r\n\n…é ", "Plain, text"]
    keys = [{"doc_id": n, "hash": 0} for n in range(len(texts))]
    batches = line_dedup._extract_lines([pa.record_batch({"key": keys, "text": texts})])
    expected = [
        (
            doc_id,
            line_number,
            " ".join("".join(chr(normalize_character(c)[0]) for c in line).split()),
        )
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(
            unicodedata.normalize("NFC", text).split("\n")
        )
    ]
    rows = pa.Table.from_batches(batches).to_pylist()
    assert (
        sorted((row["key"]["doc_id"], row["number"], row["words"]) for row in rows)
        == expected
    )


def test_simhash_is_bitwise_majority_of_distinct_ngram_hashes():
    rng = random.Random(14)
    lines = [
        "ab",
        "é一𐐨",
        "ab " * 50 + "c",
        *(random_text(rng, n) for n in [*range(2, 40), 30_000]),
    ]
    multipliers = arrays.mix64(np.arange(6)) | np.uint64(1)
    fingerprints = simhash(pa.array(["a", *lines]))
    assert not fingerprints[0].any()
    for line, fingerprint in zip(lines, fingerprints[1:]):
        hashes = np.array(list(map(ord, f"  {line}  ")), np.uint64)
        for step, width in [(1, 1), (2, 2), (2, 4)]:
            hashes = hashes[:-step] * multipliers[width] + hashes[step:]
        hashes = np.unique(hashes)
        assert (simhash(pa.array([line]))[0] == fingerprint).all()
        for part in fingerprint:
            hashes = arrays.mix64(hashes)
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            assert (
                np.packbits(2 * bits.sum(0) + bits[0] > len(bits)).view(np.int64)[0]
                == part
            )


def test_preserves_line_order_in_long_document(cluster):
    rng = random.Random(15)
    distinct_lines = [
        "".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(200)
    ]
    lines = rng.choices(distinct_lines, k=400)
    retained = list(dict.fromkeys(lines))
    actual_df = deduplicate_lines(documents(cluster, [(1, "\n".join(lines))]))
    assert_same_rows(actual_df, [(1, "\n".join(retained), 400, 400 - len(retained))])


@pytest.mark.parametrize("length", [1, 40, 64, 150, 400])
def test_edit_distance_lower_bound_is_tight(length):
    rng, pairs = random.Random(length), []
    for _ in range(40):
        base, rate = "".join(rng.choices("abcdef ", k=length)), rng.random() / 2
        edited = (
            rng.choice("abc") * rng.randint(0, 2) if rng.random() < rate else c
            for c in base
        )
        pairs.append((base, "".join(edited) + "a"))
    code_points, offsets = flatten_code_points(
        pa.array([line for pair in pairs for line in pair])
    )
    distance_filter = EditDistanceFilter(code_points.astype(np.uint8) & 15, offsets)
    left_indices = np.repeat(2 * np.arange(len(pairs)), 20)
    distances = np.repeat([edit_distance(*pair) for pair in pairs], 20)
    assert distance_filter.allow(left_indices, left_indices + 1, distances).all()
    assert (
        distance_filter.allow(left_indices + 1, left_indices, distances - 1).mean()
        < 0.2
    )


@pytest.mark.parametrize(("n_changed", "expected"), [(600, True), (601, False)])
def test_similarity_of_long_lines_with_all_edits_in_prefix(n_changed, expected):
    line = random_text(random.Random(10), 600)[:3_000]
    assert are_similar(line, "x" * n_changed + line[n_changed:], 0.8) == expected


def test_lines_differing_by_one_word_share_a_blocking_key():
    rng = random.Random(7)
    for n_words in range(1, 40):
        words = random_text(rng, n_words).split()
        variants = [
            " ".join(words[:pos] + inserted + words[pos + n_removed :])
            for pos in range(n_words + 1)
            for n_removed, inserted in [(0, []), (1, []), (0, ["new"]), (1, ["new"])]
        ]
        lines = list(filter(None, variants))
        keys, line_indices = word_blocking_keys(pa.array(lines))
        assert set(line_indices[np.isin(keys, keys[line_indices == 0])]) == set(
            range(len(lines))
        )


@pytest.mark.parametrize("letters", ["ab ", [chr(0x4E00 + n) for n in range(300)]])
def test_batched_edit_distances_are_exact(letters):
    rng, pairs = random.Random(8), []
    for length in [*range(200), *[64, 128] * 40]:
        base, rate = "".join(rng.choices(letters, k=length)), rng.random() / 2
        edited = (
            rng.choice(letters) * rng.randint(0, 2) if rng.random() < rate else c
            for c in base
        )
        pairs.append((base, "".join(edited)))
    assert edit_distances(*zip(*pairs)).tolist() == [
        edit_distance(*pair) for pair in pairs
    ]
    assert which_are_similar(pairs, 0.8).tolist() == [
        is_near_copy(*pair) for pair in pairs
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.text("abé ", max_size=20), st.text("ab ", max_size=9), st.text("ab ", max_size=9)
)
def test_similarity_is_exact(common, one, other):
    one = common + one + common[::2]
    other = common + other + common[::2]
    for divisor in (2, 5):
        expected = divisor * edit_distance(one, other) <= max(len(one), len(other))
        assert are_similar(one, other, 1 - 1 / divisor) == expected


def test_simhash_hamming_distance_reflects_text_similarity():
    rng = random.Random(5)
    lines = [random_text(rng, 100) for _ in range(200)]
    hashes, edited_hashes = (
        simhash(pa.array(batch))
        for batch in (lines, [replace_random_words(rng, line, 1) for line in lines])
    )
    assert np.bitwise_count((hashes ^ edited_hashes).view(np.uint64)).mean() < 4
    assert 30 < np.bitwise_count((hashes ^ hashes[::-1]).view(np.uint64)).mean() < 34


@pytest.mark.parametrize("n_lines", [0, 10**6, 10**11])
def test_table_masks_tolerate_any_three_bit_flips(n_lines):
    masks = table_masks(n_lines, 3)
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= n_lines.bit_length() - 1


def test_empty_input(no_docs):
    assert deduplicate_lines(no_docs).collect() == []
