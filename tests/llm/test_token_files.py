"""Token files and byte-level BPE against the tokenizers library on small invented rows."""

import os
import struct
import zlib

import pytest

from ledgerline.llm.byte_bpe import encoding_digests, sha256
from ledgerline.llm.token_files import token_file_digests

# Invented texts: odd white space, marks, special tokens, accents, a long text, repeats and a null.
TEXTS = [None, "", " ", "It's a Test, isn't it?", "aÉ B.\n\nc", "\x1c a  b\x85", "x<|endoftext|> Y", "é 漢字 🙂...", "Word-word_1 ", "long text. " * 20000, "twice", "twice"]


def tokenizer(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_token_files_hold_the_tokenizers_ids(spark, folder):
    words, start, expected = tokenizer("word_bpe_49k.json"), 0, []
    for i, text in enumerate(TEXTS):
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, token_file_digests(spark, folder).collect())) == expected


def test_digests_match_the_tokenizer(spark, folder):
    pieces, expected = tokenizer("byte_bpe_50k.json"), []
    for i, text in enumerate(TEXTS):
        ids = pieces.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha256(",".join(map(str, ids))), sha256(pieces.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, encoding_digests(spark, folder).collect())) == expected
