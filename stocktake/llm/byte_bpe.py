"""Byte-level BPE on a sentencepiece model that is written from a rank file.

Every byte becomes one character, every token a piece that scores minus its
rank, and normalisation is off.  Merging by best score is then merging by
lowest rank, so a rank file's tokenizer runs in the sentencepiece library.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from stocktake.llm.text_arrays import slices, small_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# Contractions, then words, numbers and marks with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_KEPT = 64
MOST_KEPT = 150_000

# One character for each byte, none of them white space or special to sentencepiece.
BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def parse_ranks(rank_lines: str) -> dict[bytes, int]:
    """Tokens and their ranks from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_lines.splitlines())}


def read_ranks(path: str) -> str:
    """The text of a rank file on the driver's disk."""
    with open(path, encoding="ascii") as file:
        return file.read()


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model; piece ``i + 1`` is the token of the ``i``-th lowest rank."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(ranks) + 1
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=as_characters(token), score=-ranks[token])
    return model.SerializeToString()


class Encoder:
    """Token ids as little-endian 32-bit numbers, remembered for the words seen so far.

    Where one space stands between two other characters, the split pattern
    always starts a match at it.  So a text without doubled white space can be
    cut at its spaces, and each word with the space before it encodes alike
    wherever it stands.  Other texts are split as a whole.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.ranks = ranks
        self.by_piece = np.array([0, *sorted(ranks.values())], "<u4")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.words: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in split)) - self.words.keys()
        room = MOST_KEPT - len(self.words)
        self.learn(new)
        found = [[self.words[word] for word in words[1:]] for words in split]
        rest = [text if None in ids else words[0] for text, words, ids in zip(texts, split, found, strict=True)]
        result = [first if None in ids else b"".join([first, *ids])
                  for first, ids in zip(self.encode_split([self.pattern.findall(text) for text in rest]), found,
                                        strict=True)]
        for word in new:
            if len(word) <= LONGEST_KEPT and room > 0:
                room -= 1
            else:
                del self.words[word]
        return result

    def learn(self, words: set[str]) -> None:
        """Remember the ids of each word after a space; None where white space runs past its ends."""
        whole = [word for word in words if word and not word[0].isspace() and not word[-1].isspace()]
        self.words.update(dict.fromkeys(words))
        self.words.update(zip(whole, self.encode_split([self.pattern.findall(f" {word}") for word in whole]),
                              strict=True))

    def encode_split(self, split: list[list[str]]) -> list[bytes]:
        """The ids of each list of pre-tokens, every pre-token encoded by itself."""
        pieces = list(set().union(*split))
        ids = {piece: self.ranks.get(piece.encode()) for piece in pieces}
        merged = [piece for piece in pieces if ids[piece] is None]
        found = {piece: np.uint32(rank).tobytes() for piece, rank in ids.items() if rank is not None}
        for piece, numbers in zip(merged, self.processor.encode(
                [as_characters(piece.encode()) for piece in merged], num_threads=1), strict=True):
            found[piece] = self.by_piece[numbers].tobytes()
        return [b"".join(map(found.__getitem__, pieces)) for pieces in split]


@lru_cache(1)
def encoder(rank_lines: str) -> Encoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return Encoder(parse_ranks(rank_lines))


def _encode(batches: Iterator[pa.RecordBatch], rank_lines: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids = encoder(rank_lines).encode([text or "" for text in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])


def _decode(batches: Iterator[pa.RecordBatch], rank_lines: str) -> Iterator[pa.RecordBatch]:
    ranks = parse_ranks(rank_lines)
    vocabulary = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    joined = np.frombuffer(b"".join(vocabulary), np.uint8)
    lengths = np.array([len(token) for token in vocabulary])
    starts = np.cumsum(lengths) - lengths
    for batch in small_batches(batches, "ids"):
        decoded = []
        for _, data, bounds in slices(batch.column("ids")):
            ids = data.view("<u4")
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            places = np.repeat(starts[ids] - ends[:-1], lengths[ids]) + np.arange(ends[-1])
            text, cuts = joined[places].tobytes(), ends[bounds // 4]
            decoded += [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                         [*batch.schema.names, "decoded"])


def encode_documents(docs: DataFrame, rank_lines: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit numbers.

    Special tokens in a text are ordinary text.  A null or empty text has no
    ids.  Rows are independent, so repeated rows, nulls in other columns and
    empty tables pass through; an ``ids`` column that ``docs`` has is replaced.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(lambda batches: _encode(batches, rank_lines), docs.withColumn("ids", F.lit(b"")).schema)


def decode_documents(tokens: DataFrame, rank_lines: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that ``ids`` stand for; null ids give none."""
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(lambda batches: _decode(batches, rank_lines),
                             tokens.withColumn("decoded", F.lit(b"")).schema)


def encode_and_decode(docs: DataFrame, rank_lines: str) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, by both of the above in one pass."""
    docs = docs.drop("ids", "decoded")
    return docs.mapInArrow(lambda batches: _decode(_encode(batches, rank_lines), rank_lines),
                           docs.withColumns({"ids": F.lit(b""), "decoded": F.lit(b"")}).schema)


def token_digests(docs: DataFrame, rank_lines: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of what they decode to."""
    return encode_and_decode(docs.select("doc_id", "text"), rank_lines).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again, to size and check a token corpus."""
    rank_lines = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet"), rank_lines)
