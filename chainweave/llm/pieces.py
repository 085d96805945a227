"""SentencePiece encoding that keeps track of where each piece came from."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from chainweave.llm.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁".encode()


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements.

    The map is a table of 32-bit units (its byte size comes first) followed by
    zero-terminated replacement texts.  A unit holds a label in its low byte
    (bit 31 marks a value instead), a leaf flag in bit 8, and the offset to its
    children from bit 10 on, times 256 if bit 9 is set.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix at ``start``."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for i in range(start, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & (1 << 31 | 255) != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & (1 << 31) - 1
                found = i + 1 - start, self.texts[value : self.texts.index(b"\0", value)]
        return found


@dataclass
class Encoding:
    """Ids of one text and the byte span [start, end) of each piece in it."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Ids exactly as the library gives them, with spans in the original bytes."""

    def __init__(self, model_file: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        self.rules = model.normalizer_spec
        self.suffix_space = model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        self.unknown = self.processor.unk_id()

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and for each of its bytes (and its end) the source offset."""
        if not text:
            return b"", np.zeros(1, np.int64)
        plain = not self.map.units and not self.rules.remove_extra_whitespaces
        if plain:
            source = np.arange(len(text) + 1)
            out = text
        else:
            parts, origin, at = [], [], 0
            while at < len(text):
                width = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                step, new = self.map.longest(text, at) or (width, text[at : at + width])
                squeeze = self.rules.remove_extra_whitespaces and (not parts or parts[-1].endswith(b" "))
                new = new.lstrip(b" ") if squeeze else new
                if new:
                    parts.append(new)
                    origin += [at] * len(new)
                at += step
            out, end = b"".join(parts), len(text)
            if self.rules.remove_extra_whitespaces and out.endswith(b" "):
                end = origin[-1]
                out, origin = out[:-1], origin[:-1]
            source = np.array([*origin, end], np.int64)
        if self.rules.escape_whitespaces:
            repeat = np.ones(len(source), np.int64)
            repeat[:-1][np.frombuffer(out, np.uint8) == 32] = len(SPACE_MARK)
            source, out = np.repeat(source, repeat), out.replace(b" ", SPACE_MARK)
        if self.rules.add_dummy_prefix and out:
            mark = SPACE_MARK if self.rules.escape_whitespaces else b" "
            if self.suffix_space:
                source, out = np.concatenate([source, np.full(len(mark), source[-1])]), out + mark
            else:
                source, out = np.concatenate([np.full(len(mark), source[0]), source]), mark + out
        return out, source

    def spans(self, text: bytes, ids: list[int]) -> Encoding:
        """Project pieces through the source alignment to spans of the original bytes."""
        normal, source = self.normalise(text)
        pieces = np.array(ids, np.int32)
        sizes = self._with_unknown(normal, ids) if (pieces == self.unknown).any() else self.sizes[pieces]
        ends = np.cumsum(sizes)
        source = source.astype(np.int32)  # a text of 2 GB is more than a row can hold
        return Encoding(pieces, source[ends - sizes], source[ends])

    def _with_unknown(self, normal: bytes, ids: list[int]) -> np.ndarray:
        """Sizes where an unknown piece runs up to the next known one."""
        sizes, at = [], 0
        for i, piece in enumerate(ids):
            size = int(self.sizes[piece])
            if piece == self.unknown:
                follow = self.processor.id_to_piece(ids[i + 1]).encode() if i + 1 < len(ids) else b""
                size = (normal.find(follow, at + 1) if follow else len(normal)) - at
            sizes.append(size)
            at += size
        return np.array(sizes, np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=2)
def shared_encoder(model_file: str) -> PieceEncoder:
    """One loaded model per Python worker."""
    return PieceEncoder(model_file)


BATCH = 256


def encode_documents(docs: DataFrame, model_file: str, digest: bool = False) -> DataFrame:
    """Each document's token ids with the byte span of every piece, and the decoded text.

    Returns one row per input row: doc_id, n_tokens, ids, starts, ends (spans in
    the UTF-8 text) and decoded; with ``digest`` instead of these lists the
    SHA-256 of the comma-joined ids and of the decoded text, and how many bytes
    of the text the pieces cover (``n_covered``, all of them when the alignment
    is whole).  A null text is empty and has no ids.  ``model_file`` must be
    readable on every executor.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model_file)
        for whole in frames:
            for at in range(0, len(whole), BATCH):
                frame = whole[at : at + BATCH]
                texts = [t if isinstance(t, str) else "" for t in frame["text"]]
                ids = encoder.encode(texts)
                decoded = encoder.decode(ids)
                pieces = [encoder.spans(t.encode(), i) for t, i in zip(texts, ids)]
                out = pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").to_numpy(), "n_tokens": [len(i) for i in ids]})
                if digest:
                    out["ids_sha256"] = [hashlib.sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids]
                    out["decoded_sha256"] = [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
                    out["n_covered"] = [int((p.ends - p.starts).sum()) for p in pieces]
                else:
                    out["ids"], out["decoded"] = [p.ids for p in pieces], decoded
                    out["starts"], out["ends"] = [p.starts for p in pieces], [p.ends for p in pieces]
                    out = out[["doc_id", "n_tokens", "ids", "starts", "ends", "decoded"]]
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

    kept = "ids_sha256 string, decoded_sha256 string, n_covered long"
    full = "ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, n_tokens long, {kept if digest else full}")


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def piece_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_path(), digest=True)
