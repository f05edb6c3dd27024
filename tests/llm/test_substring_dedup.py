"""Tests for shift-resistant chunking and substring deduplication on synthetic texts."""

from __future__ import annotations

import cProfile
import itertools
import pstats
import random
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    numbered,
    random_text,
)
from tickloom.llm import substring_dedup
from tickloom.llm.batches import lengths_to_offsets
from tickloom.llm.chunking import (
    GEAR,
    MAX_CHUNK_BYTES,
    chunk_bounds,
    gear_hashes,
    span_digests,
)
from tickloom.llm.substring_dedup import MIN_PASSAGE_BYTES, remove_repeated_passages


def split_into_chunks(*texts: str | None) -> list[bytes]:
    encoded_texts = [(text or "").encode() for text in texts]
    data = b"".join(encoded_texts)
    bounds = chunk_bounds(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets([len(encoded) for encoded in encoded_texts]),
    )
    return [data[start:end] for start, end in itertools.pairwise(bounds)]


def brute_force_dedup(
    rows: list[tuple], min_bytes: int = MIN_PASSAGE_BYTES
) -> list[tuple]:
    """Deduplicate without chunking: scan distinct documents in order, tracking every passage."""

    def iter_passages(text: str | None) -> Iterator[tuple[int, bytes]]:
        data = (text or "").encode()
        bounds = lengths_to_offsets(
            [len(character.encode()) for character in text or ""]
        ).tolist()
        for char_index, start in enumerate(bounds):
            # Longer passages are unions of these, so they need not be enumerated.
            for end in reversed(
                bounds[char_index : bisect(bounds, start + min_bytes + 8)]
            ):
                if end - start < min_bytes and len(data[start:end].split()) <= 50:
                    break
                yield start, data[start:end]

    distinct_docs = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    )
    passage_counts = Counter(
        passage for _, text in distinct_docs for _, passage in iter_passages(text)
    )
    results, seen = {}, set()
    for doc_id, text in distinct_docs:
        data = np.frombuffer((text or "").encode(), np.uint8)
        shared_mask, removed_mask = np.zeros((2, len(data)), bool)
        for start, passage in iter_passages(text):
            if passage_counts[passage] > 1:
                shared_mask[start : start + len(passage)] = True
                removed_mask[start : start + len(passage)] |= passage in seen
                seen.add(passage)
        deduped_text = data[~removed_mask].tobytes().decode()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(shared_mask.sum()),
            int(removed_mask.sum()),
            deduped_text,
        )
    return [results[row[:2]] for row in rows]


def test_gear_hashes_match_rolling_recurrence():
    data = random_text(1, 50).encode()
    rolling_hashes = itertools.accumulate(
        data, lambda h, b: (2 * h + int(GEAR[b])) % 2**16, initial=0
    )
    assert (
        gear_hashes(np.frombuffer(data, np.uint8)).tolist() == list(rolling_hashes)[1:]
    )


@given(st.lists(st.text("ab é漢\N{GRINNING FACE}", max_size=200), max_size=4))
@settings(deadline=None, database=None)
def test_chunks_respect_character_boundaries_and_ignore_adjacent_texts(texts):
    chunks = split_into_chunks(*texts)
    assert "".join(chunk.decode() for chunk in chunks) == "".join(texts)
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]


def test_insertion_changes_only_adjacent_chunks():
    for text in (random_text(1, 2000), random_text(1, 2000).replace(" ", "")):
        shifted = "x" + text[:5000] + " something new " + text[5000:]
        assert len(split_into_chunks(text)) > 250
        assert len(set(split_into_chunks(text)) - set(split_into_chunks(shifted))) <= 5


def test_dedup_matches_brute_force(spark):
    passage = random_text(70, 90)
    texts = [
        f"{random_text(n, n % 50)} {passage} {random_text(n + 50, 25)}"
        for n in range(100, 120)
    ]
    texts.append(f"{random_text(71, 80)} and {random_text(71, 80)}")
    rows = [*EDGE_CASE_ROWS, *numbered(texts), (None, passage)]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(
        result.drop("shared_spans", "removed_spans"), brute_force_dedup(rows)
    )


def test_removes_duplicates_over_fifty_words_and_keeps_short_shared_lines(spark):
    def embed_in_random_text(seed: int, passage: str) -> str:
        return f"{random_text(seed, 30)} {passage} {random_text(seed + 1000, 30)}"

    originals = [embed_in_random_text(n, random_text(n + 5000, 51)) for n in range(100)]
    duplicates = [
        embed_in_random_text(n + 100, random_text(n + 5000, 51)) for n in range(100)
    ]
    clean_texts = [
        embed_in_random_text(n + 200, random_text(9000, 12)) for n in range(100)
    ]
    rows = numbered(originals + duplicates + clean_texts)
    result = remove_repeated_passages(documents(spark, rows))
    deduped_texts = collect_by_id(result, "text")
    assert [doc_id for doc_id, text in rows if deduped_texts[doc_id] != text] == list(
        range(200, 300)
    )
    assert set(collect_by_id(result.filter("shared_bytes > 0"), "text")) == set(
        range(100, 300)
    )
    for row in collect_records(result.filter("removed_bytes > 0")):
        (span,) = row["removed_spans"]
        removed_text = (
            duplicates[row["doc_id"] - 200]
            .encode()[span["start"] : span["end"]]
            .decode()
        )
        assert removed_text in originals[row["doc_id"] - 200]


def test_chunks_do_not_exceed_max_size():
    for text in (random_text(1, 5000), "Of " * 200, "x" * 600):
        assert (
            max(map(len, split_into_chunks(f"{random_text(2, 30)} {text}")[1:]))
            <= MAX_CHUNK_BYTES
        )


def test_deduplicates_periodic_runs_across_lengths_and_within_document(spark):
    patterns = ["Of ", "x", "漢字", "buy it now, "]
    runs = [
        pattern * (size // len(pattern.encode()))
        for pattern in patterns
        for size in (393, 324)
    ]
    rows = numbered(
        [
            f"{random_text(n, 30)} {run} {random_text(n + 50, 30)}"
            for n, run in enumerate(runs)
        ]
    )
    records = collect_records(remove_repeated_passages(documents(spark, rows)))
    assert len(records) == len(rows)
    for row in records:
        index = row["doc_id"] - 100
        assert (
            row["shared_bytes"]
            >= row["removed_bytes"]
            > 0.75 * len(runs[index].encode())
        )
        assert row["text"].startswith(random_text(index, 29))


def test_passages_at_length_threshold_are_fully_removed(spark):
    rng = random.Random(0)
    passages = [" ".join(rng.choices("0123456789", k=51)) for _ in range(30)]
    passages += [rng.randbytes(MIN_PASSAGE_BYTES // 2).hex() for _ in range(30)]
    too_short = [passage[:0:-1] for passage in passages]
    originals = [
        f"{random_text(n, 20)}<{text}>{n}"
        for n, text in enumerate(passages + too_short)
    ]
    duplicates = [
        f"{n}[{text}]{random_text(n + 500, 20)}"
        for n, text in enumerate(passages + too_short)
    ]
    stripped_texts = [
        text.replace(passage, "") for text, passage in zip(duplicates, passages)
    ]
    deduped_texts = collect_by_id(
        remove_repeated_passages(documents(spark, numbered(originals + duplicates))),
        "text",
    )
    assert deduped_texts == dict(
        numbered(originals + stripped_texts + duplicates[len(passages) :])
    )


@pytest.mark.parametrize("min_bytes, crowded", [(40, 8), (128, 0), (128, 10**6)])
def test_overlapping_unicode_excerpts_match_brute_force(
    spark, monkeypatch, min_bytes, crowded
):
    monkeypatch.setattr(substring_dedup, "CROWDED_SEAM", crowded)
    rng = random.Random(min_bytes)
    alphabets = ["ab ", "漢字é\N{GRINNING FACE}", ["1 ", "2 ", "é ", "34\n"]]
    sources = ["".join(rng.choices(alphabet, k=1500)) for alphabet in alphabets]
    sources += [random_text(1, 300), "Of " * 500, "x" * 1500, random_text(2, 4) * 80]

    def sample_excerpt() -> str:
        return rng.choice(sources)[rng.randrange(1300) :][: rng.randrange(200)]

    rows = numbered(
        ["".join(sample_excerpt() for _ in range(n % 4)) for n in range(120)]
    )
    result = remove_repeated_passages(documents(spark, rows), min_bytes)
    assert_same_rows(
        result.drop("shared_spans", "removed_spans"), brute_force_dedup(rows, min_bytes)
    )


def test_passage_hashing_is_vectorized():
    data = np.frombuffer(random_text(1, 10_000).encode(), np.uint8)
    matcher = substring_dedup._PassageMatcher(
        data, lengths_to_offsets([len(data)]), MIN_PASSAGE_BYTES
    )
    _, starts, ends = matcher.shortest_passages()
    with cProfile.Profile() as profile:
        digests = matcher.digests(starts, ends)
    assert len(set(digests.tolist())) == len(starts) > 50_000
    assert pstats.Stats(profile).total_calls < len(starts) / 50


def test_digests_match_if_and_only_if_bytes_match():
    # Adversarial inputs for weak hashes: zeros, the Thue-Morse sequence and pairs of flipped bits.
    thue_morse = bytes(97 + n.bit_count() % 2 for n in range(4096))
    samples = [bytes(size) for size in range(8, 200)] + [
        thue_morse[:2048],
        thue_morse[2048:],
    ]
    samples += [
        thue_morse[start : start + size]
        for start in range(100)
        for size in range(8, 100)
    ]
    samples += [
        (2**a + 2**b).to_bytes(25) for a, b in itertools.combinations(range(200), 2)
    ]

    def pair_with_digests(spans: list[bytes]) -> list[tuple[bytes, int]]:
        data = np.frombuffer(b"".join(spans), np.uint8)
        offsets = lengths_to_offsets(list(map(len, spans)))
        return list(
            zip(
                spans,
                span_digests(data, offsets[:-1], offsets[1:]).tolist(),
                strict=True,
            )
        )

    pairs = set(pair_with_digests(samples))
    assert len(pairs) == len(set(samples)) == len({digest for _, digest in pairs})
    assert all(set(pair_with_digests([sample])) <= pairs for sample in samples[::97])
    assert pair_with_digests([]) == []
    with pytest.raises(ValueError, match="at least 8 bytes"):
        pair_with_digests([b"short"])


@pytest.mark.parametrize("min_bytes", [40, 128, 300])
def test_shortest_passages_are_complete_and_sorted(min_bytes):
    rng = random.Random(min_bytes)
    alphabets = ["ab ", "漢é\N{GRINNING FACE}", ["1 ", "é ", "3\n"], [" 1"], " "]
    sizes = [0, 3, 50, 51, 52, 130]
    texts = [
        "".join(rng.choices(alphabet, k=k)) for k in sizes for alphabet in alphabets
    ]
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text.encode()) for text in texts])
    expected = set()
    for text_index, text in enumerate(texts):
        bounds = offsets[text_index] + lengths_to_offsets(
            [len(character.encode()) for character in text]
        )
        passages = [
            (text_index, start, end)
            for start, end in itertools.combinations(bounds.tolist(), 2)
            if end - start >= min_bytes or len(data[start:end].split()) > 50
        ]
        expected.update(
            {passage[1]: passage for passage in reversed(passages)}.values()
        )
        expected.update({passage[2]: passage for passage in passages}.values())
    matcher = substring_dedup._PassageMatcher(
        np.frombuffer(data, np.uint8), offsets, min_bytes
    )
    assert list(zip(*matcher.shortest_passages())) == sorted(expected)


def test_dedup_matches_brute_force_when_hash_table_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "HASHED_SEAMS", 0)
    rows = numbered(
        [
            f"{random_text(n, 20)} {random_text(9, 60 + n)} {random_text(n + 50, 20)}"
            for n in range(5)
        ]
    )
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(
        result.drop("shared_spans", "removed_spans"), brute_force_dedup(rows)
    )


def test_keeps_one_copy_of_passage_when_documents_share_id(spark):
    rows = [(1, f"{random_text(n, 20)} {random_text(9, 80)}") for n in (1, 2)]
    assert (
        remove_repeated_passages(documents(spark, rows))
        .filter("removed_bytes > 0")
        .count()
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
