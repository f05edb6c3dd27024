"""Tests for Simple-8b encoding and lossless round trips of token IDs through token files."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, numbered, random_text
from tickloom.llm import simple8b, tokenizing
from tickloom.llm.token_files import read_token_ids, read_token_range, write_token_ids
from tickloom.llm.tokenizing import TokenizerFile

END = 2
SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
CHARACTERS = st.one_of(
    *map(st.sampled_from, (SPACES, " \n", "'sΣé\u0301")), st.characters(codec="utf-8")
)
RUNS = st.integers(0, 63).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
BLOCKS = st.lists(
    st.one_of(RUNS, st.lists(st.integers(-(2**63), 2**63 - 1))), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read("word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_files(spark, tokenizer, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "odd")
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        write_token_ids(
            documents(spark, EDGE_CASE_ROWS), path, tokenizer, END, by_word=True
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    return path


def expected_token_bytes(tokenizer: TokenizerFile, text: str | None) -> bytes:
    ids = tokenizer.load().encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END], "<u4").tobytes()


@given(BLOCKS)
@settings(deadline=None, database=None)
def test_blocks_decode_independently(blocks):
    values = np.array([value for block in blocks for value in block], np.int64)
    words, offsets = simple8b.pack(
        values, np.array([len(block) for block in blocks], np.int64)
    )
    assert simple8b.unpack(words)[0].tolist() == values.tolist()
    for block, start, end in zip(blocks, offsets, offsets[1:]):
        assert simple8b.unpack(words[start:end])[0].tolist() == block


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_packs_max_values_into_one_word(selector):
    values = np.full(simple8b.COUNTS[selector], 2 ** simple8b.WIDTHS[selector] - 1)
    words, _ = simple8b.pack(values, np.array([len(values)]))
    assert (words >> 60).tolist() == [selector]


def test_bit_layout_of_packed_words_and_escapes():
    words, offsets = simple8b.pack(np.array([1, 2, 40_000, -1]), np.array([3, 1]))
    assert words.tolist() == [13 << 60 | 40_000 << 40 | 2 << 20 | 1, 0xF, 2**64 - 1]
    assert offsets.tolist() == [0, 1, 3]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(st.lists(st.lists(CHARACTERS, max_size=30).map("".join)))
@settings(deadline=None, database=None)
def test_encoding_by_word_matches_encoding_whole_texts(name, texts):
    tokenizer = TokenizerFile.read(name)
    column = pa.array(texts, pa.string())
    assert (
        tokenizer.ids_by_word(column).to_pylist() == tokenizer.ids(column).to_pylist()
    )


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 0)
    column = pa.array([random_text(7, 200), "the " + random_text(8, 200)])
    assert tokenizer.ids_by_word(column).equals(tokenizer.ids(column))


def test_files_contain_all_rows_sorted_by_doc_id(spark, tokenizer, odd_files):
    decoded = sorted(
        collect_rows(read_token_ids(spark, odd_files)), key=lambda row: row[1]
    )
    expected = [
        (doc_id, expected_token_bytes(tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row[0], row[3]) for row in decoded], expected)

    doc_ids, starts, lengths, ids = zip(*decoded)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(lengths) == [len(token_bytes) // 4 for token_bytes in ids]
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()
    parquet_table = pq.read_table(odd_files)
    assert parquet_table["doc_id"].to_pylist() == list(doc_ids)
    assert len(parquet_table["shard"].unique()) > 1


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (130, 3000), (5000, 5257), (9, 9), (20_000, 10**9)]
)
def test_read_token_range_matches_corpus_slice(spark, odd_files, start, stop):
    def concat_token_bytes(df) -> bytes:
        return b"".join(
            ids for _, ids in sorted(collect_rows(df.select("start", "ids")))
        )

    corpus_bytes = concat_token_bytes(read_token_ids(spark, odd_files))
    assert (
        concat_token_bytes(read_token_range(spark, odd_files, start, stop))
        == corpus_bytes[4 * start : 4 * stop]
    )


def test_prefix_space_tokenizer_requires_whole_text_encoding(spark, tmp_path):
    config = json.loads(TokenizerFile.read("byte_bpe_50k.json").definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    prefix_tokenizer = TokenizerFile(json.dumps(config))
    rows = numbered(["a  b\n", " c"])
    path = str(tmp_path / "tokens")
    with pytest.raises(ValueError, match="word by word"):
        write_token_ids(
            documents(spark, rows), path, prefix_tokenizer, END, by_word=True
        )
    write_token_ids(documents(spark, rows), path, prefix_tokenizer, END)
    expected = [
        (doc_id, expected_token_bytes(prefix_tokenizer, text)) for doc_id, text in rows
    ]
    assert_same_rows(read_token_ids(spark, path).select("doc_id", "ids"), expected)


def test_read_raises_on_corrupt_record(spark, odd_files, tmp_path):
    # Simulate corruption by dropping the first 64-bit word of each record.
    corrupt_df = spark.read.parquet(odd_files).selectExpr(
        "* EXCEPT (words)", "substr(words, 9) words"
    )
    corrupt_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="damaged token file"):
        collect_rows(read_token_ids(spark, str(tmp_path / "damaged")))


def test_empty_input_writes_no_records(spark, tokenizer, tmp_path):
    write_token_ids(documents(spark, []), str(tmp_path / "tokens"), tokenizer, END)
    assert read_token_ids(spark, str(tmp_path / "tokens")).isEmpty()
