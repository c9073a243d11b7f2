"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Short texts are encoded where they lie. A text longer than ``leaf_chars`` is
halved until every part is short enough, its parts are encoded by different
tasks, and neighbours are then joined as a tree. At each join a window around
the cut is encoded again and grows until both sides agree exactly:

* A cut between a visible ASCII character and white space always ends a token
  and the text behind it is read as if it stood alone. If the window reaches
  such a place on both sides, everything outside it stands.
* Inside an unbroken run of letters there is no such place. There the window's
  first token must equal the left side's token at that point and its last token
  the right side's. A sequence of byte-pair tokens is the text's encoding exactly
  if each neighbouring pair is, so the joined sequence is then right as a whole.

If neither holds up to the ends of both sides, the window is the whole text.

Null counts as an empty text; empty texts have no tokens. Rows are never merged:
repeated rows each get their result, and all other columns pass through.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF_CHARS = 32_768
FIRST_WINDOW = 64

# How byte-level vocabularies split a text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=[!-~])(?=[ \t\r\n])")
_LETTERS = regex.compile(r"\p{L}+")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON text; by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Codec:
    """Encodes and decodes single texts."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte = _byte_of_character()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.token = {n: b for b, n in ranks.items()} | {n: s.encode() for s, n in special.items()}

    def encode(self, text: str) -> np.ndarray:
        named = any(s in text for s in self.special)
        return self.encoding.encode_to_numpy(text, allowed_special="all" if named else set(), disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """The encoding of two neighbouring texts put together, from their own encodings."""
        (a, a_ids), (b, b_ids) = left, right
        width = FIRST_WINDOW
        while True:
            tail, head = a[-width:], b[:width]
            cuts = [m.start() for m in _CUT.finditer(tail)]
            cut = _CUT.search(head)
            start = cuts[-1] if cuts else 0 if len(tail) == len(a) else None
            end = cut.start() if cut else len(b) if len(head) == len(b) else None
            if start is not None and end is not None:
                i = len(a_ids) - self._tokens(a_ids[::-1], len(tail[start:].encode()))
                j = self._tokens(b_ids, len(head[:end].encode()))
                middle = self.encode(tail[start:] + head[:end])
                return a + b, np.concatenate([a_ids[:i], middle, b_ids[j:]])
            if _LETTERS.fullmatch(tail + head):
                i, before = self._aligned(a_ids[::-1], width // 2, backwards=True)
                j, behind = self._aligned(b_ids, width // 2, backwards=False)
                i = len(a_ids) - i
                middle = self.encode((before + behind).decode())
                if i < len(a_ids) and j and len(middle) and middle[0] == a_ids[i] and middle[-1] == b_ids[j - 1]:
                    return a + b, np.concatenate([a_ids[:i], middle, b_ids[j:]])
            width *= 2

    def _tokens(self, ids: np.ndarray, size: int) -> int:
        """How many leading ids make up ``size`` bytes."""
        count = 0
        while size > 0:
            size -= len(self.token[int(ids[count])])
            count += 1
        return count

    def _aligned(self, ids: np.ndarray, chars: int, backwards: bool) -> tuple[int, bytes]:
        """Leading ids of at most about ``chars`` characters that end between characters, and their bytes."""
        taken: list[bytes] = []
        best, length = 0, 0
        for n, token in enumerate(ids):
            piece = self.token[int(token)]
            if length + len(piece) > chars:
                break
            taken.append(piece)
            length += len(piece)
            follows = piece if backwards else self.token[int(ids[n + 1])] if n + 1 < len(ids) else b"."
            if follows[0] & 0xC0 != 0x80:
                best = n + 1
        return best, b"".join(taken[:best][::-1] if backwards else taken[:best])

    def join_all(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        while len(parts) > 1:
            joined = [self.join(parts[n], parts[n + 1]) for n in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2 :]
        return parts[0][1]


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def halves(text: str, leaf_chars: int) -> list[str]:
    """The text in order, halved until no part is longer than ``leaf_chars``."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], leaf_chars) + halves(text[middle:], leaf_chars)


def _packed(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _encoder(shared: Broadcast):
    """Texts to their packed ids and the text these decode to."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids, decoded = [], []
        for text in texts:
            found = codec.encode(text.as_py() or "")
            ids.append(_packed(found))
            decoded.append(codec.decode(found))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encode


def encode_texts(
    docs: DataFrame,
    vocabulary: str,
    text: str = "text",
    ids: str = "ids",
    decoded: str = "decoded",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add the token ids of each whole text, and the text that they decode to.

    The ids are little-endian unsigned 32-bit integers in one binary value.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode = _encoder(shared)
    long = F.coalesce(F.length(text), F.lit(0)) > leaf_chars
    short_rows = docs.where(~long).withColumn("__coded", encode(text))
    both = short_rows.unionByName(_encode_long(docs.where(long), shared, encode, text, leaf_chars))
    return both.withColumns({ids: F.col("__coded.ids"), decoded: F.col("__coded.decoded")}).drop("__coded")


def _encode_long(docs: DataFrame, shared: Broadcast, encode, text: str, leaf_chars: int) -> DataFrame:
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([halves(t.as_py(), leaf_chars) for t in texts], pa.list_(pa.string()))

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        codec = _codec(shared.value)
        parts = parts.sort_values("part")
        pairs = [(t, np.frombuffer(i, dtype="<u4")) for t, i in zip(parts["piece"], parts["ids"])]
        ids = codec.join_all(pairs)
        return pd.DataFrame({"digest": parts["digest"].iloc[:1], "ids": [_packed(ids)], "decoded": [codec.decode(ids)]})

    # Equal texts are encoded once; the digest brings the result back to every row.
    digest = F.sha2(F.col(text), 256)
    pieces = (
        docs.select(digest.alias("digest"), F.col(text).alias("piece"))
        .dropDuplicates(["digest"])
        .select("digest", F.posexplode(cut("piece")).alias("part", "piece"))
        .repartition("digest", "part")
        .select("digest", "part", "piece", encode("piece")["ids"].alias("ids"))
    )
    joined = pieces.groupBy("digest").applyInPandas(join, "digest string, ids binary, decoded string")
    found = joined.select(F.col("digest").alias("__digest"), F.struct("ids", "decoded").alias("__coded"))
    return docs.withColumn("__digest", digest).join(found, "__digest").drop("__digest")


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each row's stored token ids stand for; null ids are an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([codec.decode(np.frombuffer(p.as_py() or b"", dtype="<u4")) for p in packed], pa.string())

    return encoded.withColumn(text, decode(ids))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: its token count and digests of its ids and its decoded text."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, vocabulary)
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
