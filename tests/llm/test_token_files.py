import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.token_files import (
    DEFAULT_TOKENIZER,
    TokenFileLayout,
    SequenceFile,
    compute_token_checksums,
    write_token_files,
)
from tallyhouse.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS, generate_random_text, table


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_full_texts(texts, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(7)
    fragments = [
        *" \n\t\r\x0b\x1c\x85  　.,'!é×я日🙂a7",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)),
    ]
    encoder = Encoder(read_tokenizer_definition(name), np.dtype(np.uint16))
    for batch in (texts, texts[:50], [None], ["a"]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == encode_full_texts(batch, name)


@pytest.mark.parametrize(
    "texts",
    [
        [b"<|endoftext", b"|>", b" it", b"'s", b" one ", b" two"],
        # Synthetic input containing invalid UTF-8 bytes.
        [b"a cut\xc3", b" short \xff word", b" whole"],
    ],
)
def test_adjacent_texts_are_encoded_independently(texts):
    ids, offsets = Encoder(read_tokenizer_definition(), np.dtype(np.uint16)).encode(
        pa.array(texts)
    )
    expected = encode_full_texts(text.decode(errors="replace") for text in texts)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(7)
    output_dir = str(tmp_path / "token files")
    texts = [
        *EDGE_CASE_TEXTS,
        "! !",
        generate_random_text(rng, 20_000),
        *(generate_random_text(rng, size) for size in range(40)),
    ]
    rows = [(None, "unnamed"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    documents = table(session, TEXTS, rows[::-1])
    manifest = write_token_files(
        documents, output_dir, layout=TokenFileLayout(16, batch_sequences=5)
    )

    all_tokens, expected = [], []
    for (doc_id, _), ids in zip(rows, encode_full_texts(text for _, text in rows)):
        checksum = zlib.crc32(np.array([*ids, 0], "<u4"))
        expected.append((doc_id, len(all_tokens), len(ids) + 1, checksum))
        all_tokens += [*ids, 0]
    Path(output_dir, "part-000000-of-a-failed-attempt.arrows").write_bytes(
        b"made up for the test"
    )
    assert (
        compute_token_checksums(session, output_dir).orderBy("start").collect()
        == expected
    )

    parts = [
        SequenceFile(f"{output_dir}/{row.name}")
        for row in manifest.orderBy("start").collect()
    ]
    sequences = [sequence for part in parts for sequence in part]
    assert len(parts) > 1 and all(
        len(ids) == 16 and not ids.flags.owndata for ids, _ in sequences
    )
    assert [
        token for ids, mask in sequences for token in ids[mask.to_pylist()]
    ] == all_tokens
    with pytest.raises(FileExistsError):
        write_token_files(documents, output_dir)


def test_handles_empty_input(spark, location):
    assert write_token_files(table(spark, TEXTS, []), location).isEmpty()
    assert compute_token_checksums(spark, location).isEmpty()
