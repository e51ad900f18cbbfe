import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.errors import DataRejected
from ordermart.llm import framing, queries
from ordermart.llm.encoding import Encoder, resolve_tokenizer_path
from ordermart.llm.splitting import SegmentCache
from ordermart.llm.token_records import INDEX_ENTRY_DTYPE, read_records, write_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    decode_ids,
    plain_ids,
    plain_tokenizer,
    make_text,
    sample_rows,
)

TOKENIZER = resolve_tokenizer_path(queries.TOKENIZER_FILE)
ENCODERS = {
    n: Encoder(resolve_tokenizer_path(n))
    for n in (queries.TOKENIZER_FILE, "word_bpe_49k.json")
}
TEXT_FRAGMENTS = [
    *" \n\t.'1aé漢😀\x1c\x85\xa0 　",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ENCODERS)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=300, deadline=None)
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    ids, bounds = ENCODERS[name].encode(pa.array(texts), end_id=7)
    expected = [
        plain_tokenizer(name).encode(t, add_special_tokens=False).ids + [7]
        for t in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_full_cache_evicts_newest_entries():
    cache_misses = []
    cache = SegmentCache(
        lambda uncached: cache_misses.extend(uncached) or list(map(len, uncached)),
        capacity=4,
    )
    segments = [b"x" * length for length in range(1, 7)]
    assert cache(pa.array(segments)) == cache(pa.array(segments)) == [1, 2, 3, 4, 5, 6]
    assert cache_misses == segments + segments[3:]


@given(st.lists(st.binary(max_size=700), max_size=4))
@settings(deadline=None)
def test_crc32c_matches_bitwise_reference(messages):
    def bitwise_crc32c(message):
        crc = 0xFFFFFFFF
        for byte in message:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
        return crc ^ 0xFFFFFFFF

    messages = [b"123456789", bytes(range(256)) * 5, *messages]
    assert bitwise_crc32c(messages[0]) == 0xE3069283
    assert framing.crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_detects_corruption_and_truncation_at_every_offset():
    (record,) = framing.frame_records([b"some ids"])
    assert framing.unframe_records([record]) == [b"some ids"]
    for offset in range(len(record)):
        # Deliberately corrupted for the test.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(DataRejected):
                framing.unframe_records([corrupted])


def test_sample_data_matches_reference(spark, small_data):
    expected, start = Counter(), 0
    for doc_id, text, *_ in sorted(sample_rows(small_data)):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert row_multiset(queries.token_record_audit(spark, small_data)) == expected


def test_files_support_sequential_indexed_and_shuffled_reads(
    spark, as_if_large, tmp_path
):
    output_dir = str(tmp_path / "odd name%20")
    texts = [make_text(30, n) for n in range(60)]
    write_records(
        documents(spark, [*enumerate(texts)][::-1]),
        output_dir,
        TOKENIZER,
        0,
        file_bytes=900,
    )
    actual_ids = []
    for path in sorted(Path(output_dir).glob("part-*.tfrecord")):
        data = path.read_bytes()
        for entry in np.fromfile(path.with_suffix(".index"), INDEX_ENTRY_DTYPE):
            (length,) = struct.unpack_from("<Q", data, entry["offset"])
            actual_ids.append(
                np.frombuffer(data, "<u2", length // 2, entry["offset"] + 12).tolist()
            )
        assert len(data) < 1200
    assert actual_ids == [[*plain_ids(text), 0] for text in texts]

    shuffled = read_records(spark, output_dir, shuffle_seed=1).collect()
    assert shuffled != sorted(shuffled) == read_records(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_records(documents(spark, []), output_dir, TOKENIZER, 0)

    path.write_bytes(
        data[:20] + b"\xff\xff" + data[22:]
    )  # Deliberately corrupted for the test.
    with pytest.raises(Exception, match="checksum"):
        read_records(spark, output_dir).collect()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows(spark, odd_docs, as_if_large, target, end_id):
    write_records(odd_docs, target, TOKENIZER, end_id)
    records = read_records(spark, target).collect()
    expected = Counter(
        (doc_id, (*plain_ids(text), end_id)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, tuple(decode_ids(row.ids))) for row in records) == expected
    )
    assert [row.doc_id for row in records] == [
        None,
        None,
        -7,
        1,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        2**62,
    ]
    assert [row.start for row in records] == [
        0,
        *accumulate(r.n_tokens for r in records[:-1]),
    ]


def test_empty_table(spark, no_docs, target):
    write_records(no_docs, target, TOKENIZER, 0)
    assert read_records(spark, target).count() == 0
