import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from pagefold.llm.packing import (
    SequenceLimits,
    pack_bins,
    pack_examples,
    explode_segments,
)
from pagefold.llm.queries import TOKENIZER_FILE, packed_documents, build_packed_segments
from tests.llm.support import to_multiset, make_df, read_table_rows
from tests.support import physical_plan

EXAMPLES_SCHEMA = "doc_id long, ids binary, loss_mask binary"


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[7, 7, 3, 3], [1, 1, 1, 1], [1, 1, 8, 8]])
    assert sorted(map(sorted, pack_bins(demands, np.array([10, 4, 9])))) == [
        [0, 2],
        [1, 3],
    ]


@pytest.mark.parametrize("pool_size", [1, 50, 2048])
def test_instruction_packing_respects_limits_and_preserves_all_tokens(spark, pool_size):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    examples = {}
    for doc_id in range(400):
        mask = bytes(rng.choice([1, 5, 40, 150])) + b"\1" * rng.choice(
            [0, 3, 9, 30, 70]
        )
        examples[doc_id] = (rng.randbytes(4 * len(mask)), mask)
    examples_df = spark.createDataFrame(
        [(doc_id, *example) for doc_id, example in examples.items()], EXAMPLES_SCHEMA
    ).coalesce(2)
    sequences = pack_examples(examples_df, limits, pool_size).coalesce(1).collect()
    segments_by_doc = defaultdict(list)
    for _, ids, mask, segments in sequences:
        assert len(mask) <= 128 and len(segments) <= 4 and sum(mask) <= 64
        assert [0, *np.cumsum([segment.length for segment in segments])] == [
            *(segment.offset for segment in segments),
            len(mask),
        ]
        for doc_id, start, length, _, offset in segments:
            segments_by_doc[doc_id].append(
                (
                    start,
                    ids[4 * offset : 4 * (offset + length)],
                    mask[offset : offset + length],
                )
            )
    assert {
        n: tuple(map(b"".join, list(zip(*sorted(doc_segments)))[1:]))
        for n, doc_segments in segments_by_doc.items()
    } == examples
    assert all(
        len(segments_by_doc[n]) == 1
        for n, (_, mask) in examples.items()
        if len(mask) <= 128 and sum(mask) <= 64
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)


def test_handles_missing_ids_and_masks(spark):
    rows = [
        (1, None, None),
        (2, b"", b"\1"),
        (3, bytes(12), b"\0"),
        (None, bytes(4), None),
    ]
    sequences = pack_examples(spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1))
    assert [row.loss_mask for row in sequences.collect()] == [b"\0\1\1\1"]
    assert to_multiset(
        explode_segments(sequences).select("doc_id", "ids")
    ) == to_multiset([(3, bytes(12)), (None, bytes(4))])
    with pytest.raises(ValueError, match="limit"):
        SequenceLimits(loss_tokens=0)


def test_handles_null_empty_duplicate_and_long_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a a"),
        (3, "a a"),
        (4, "a " * 2047),
        (5, "a " * 204_800),
    ]
    segments = build_packed_segments(make_df(spark, rows)).select("doc_id", "length")
    assert to_multiset(segments) == to_multiset(
        [
            (1, 1),
            (2, 1),
            (None, 2),
            (3, 3),
            (3, 3),
            (4, 2048),
            *[(5, 2048)] * 100,
            (5, 1),
        ]
    )
    assert build_packed_segments(make_df(spark, [])).count() == 0


def test_tokenization_and_packing_run_in_one_python_worker(spark):
    plan = physical_plan(build_packed_segments(make_df(spark, [(1, "a")])))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_query_packs_every_token_once_with_little_padding(spark, sample_archive):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    tokens_by_doc = {
        row["doc_id"]: [*reference_tokenizer.encode(row["text"] or "").ids, 1]
        for row in read_table_rows(sample_archive, "documents")
    }
    segments = packed_documents(spark, sample_archive).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start : segment.start + segment.length], "<u4")
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
