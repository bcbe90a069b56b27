"""Exact round-trip tests for bit packing, encoding and token files."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm.bit_packing import bits_per_token, pack, unpack
from salesmart.llm.corpus import load_default_encoder
from salesmart.llm.encoding import TextEncoder
from salesmart.llm.queries import token_file_digests
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.llm.token_shards import ShardReader, ShardWriter, TokenStream
from salesmart.sources.tables import TableExistsError
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_pandas_table,
    texts,
)
from tests.support import values

TEXT_FRAGMENTS = [
    *" \n\t\xa0 　\x1c\x85'.9éЖ文🙂",
    " ",
    "  ",
    "a",
    "it",
    "'s",
    "'ll",
    "The",
    "<|endoftext|>",
]


def split(ids, offsets):
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], np.uint32), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 77, dtype=np.uint32)
    packed_int = sum(
        int(token_id) << (bits * index) for index, token_id in enumerate(ids)
    )
    assert pack(ids, bits).tobytes() == packed_int.to_bytes(
        -(-77 * bits // 8), "little"
    )
    assert unpack(pack(ids, bits), bits, 77).tolist() == ids.tolist()


def test_per_word_encoding_matches_full_text_encoding(library_ids):
    encoder = load_default_encoder()

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(contents):
        assert split(*encoder.encode(pa.array(contents, pa.string()))) == list(
            map(library_ids, contents)
        )

    assert_encodings_match()


def test_other_tokenizer_types_use_full_text_encoding():
    contents = ["Two  WORDS", "", "it's here"]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in contents
    ]
    assert (
        split(
            *TextEncoder.named("word_bpe_49k.json", end_id=7).encode(pa.array(contents))
        )
        == expected
    )


def test_shard_reader_supports_random_access_by_range_and_document(tmp_path):
    path = str(tmp_path / "shard")
    ids = np.random.default_rng(0).integers(0, 2**11, 100, dtype=np.uint32)
    writer = ShardWriter(path, bits=11, block_ids=7)
    writer.append(pa.array([3, 8]), ids[:40], np.array([0, 1, 40]))
    writer.append(pa.array([9, None]), ids[40:], np.array([0, 50, 60]))
    writer.close()
    with ShardReader(f"file://{path}") as reader:
        assert all(
            reader.ids(start, end).tolist() == ids[start:end].tolist()
            for end in range(101)
            for start in range(0, end, 3)
        )
        assert reader.document(9).tolist() == ids[40:90].tolist()
        with pytest.raises(KeyError):
            reader.document(4)
    Path(path).write_bytes(Path(path).read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(path)


def test_edge_case_rows_round_trip_in_sorted_order(spark, folder, encoder, library_ids):
    write_token_files(make_edge_case_documents_df(spark), folder, encoder)
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()),
    )
    actual = values(read_token_files(folder), "start", "doc_id", "ids")
    assert [row[1:] for row in actual] == [
        (row[0], library_ids(row[1])) for row in sorted_rows
    ]
    assert [row[0] for row in actual] == [
        0,
        *accumulate(len(row[2]) for row in actual[:-1]),
    ]


def test_reads_only_manifest_shards_and_rejects_overwrite(
    spark, configure, folder, encoder, library_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    contents = [generate_text(seed, 30) for seed in range(20)]
    write_token_files(
        texts(spark, contents), folder, encoder, block_ids=50, shard_ids=300
    )
    shards = list(Path(folder.uri).glob("*.ids"))
    assert len(shards) > 2
    shards[0].with_name("shard-of-a-lost-executor.ids").write_bytes(
        shards[0].read_bytes()
    )
    assert [ids for _, ids in values(read_token_files(folder), "start", "ids")] == list(
        map(library_ids, contents)
    )
    with pytest.raises(TableExistsError):
        write_token_files(texts(spark, ["other"]), folder, encoder)


def test_token_stream_supports_random_access_across_shards(
    spark, configure, folder, encoder, library_ids
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (doc_id, generate_text(str(doc_id), 20)) for doc_id in [*range(0, 40, 2), None]
    ]
    write_token_files(
        make_documents_df(spark, rows), folder, encoder, block_ids=16, shard_ids=100
    )
    stream = TokenStream(folder.qualified_uri(), open_shards=2)
    all_tokens = [token for _, text in rows for token in library_ids(text)]
    assert len(folder.names("*.ids")) > 4 and stream.n_tokens == len(all_tokens)
    for length in (1, 333):
        for start in range(len(all_tokens) - length + 1):
            assert (
                stream.ids(start, start + length).tolist()
                == all_tokens[start : start + length]
            )
    assert all(
        stream.document(doc_id).tolist() == library_ids(text)
        for doc_id, text in rows[:-1]
    )
    for missing_id in (-1, 7, 99):
        with pytest.raises(KeyError):
            stream.document(missing_id)
    with pytest.raises(IndexError):
        stream.ids(0, len(all_tokens) + 1)


def test_empty_input_produces_no_tokens(spark, folder, encoder):
    write_token_files(texts(spark, []), folder, encoder)
    assert (
        read_token_files(folder).collect() == []
        and TokenStream(folder.uri).n_tokens == 0
    )


def test_token_file_digests_match_reference_tokenizer(spark, small_data, library_ids):
    corpus = read_pandas_table(small_data, "documents").sort_values("doc_id")
    ids = [np.array(library_ids(text), "<u4") for text in corpus.text]
    expected = zip(
        corpus.doc_id,
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert values(token_file_digests(spark, small_data)) == list(expected)
