"""SentencePiece BPE encoding and decoding that matches the library's output. Requires no shuffle.

A merge can only join characters that are adjacent in some vocabulary piece. Texts are split at all other positions
with vectorized operations, and each distinct fragment is encoded with the prefix table once per task.
"""

import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wardlight.llm.batches import (
    slice_bytes,
    iter_chunk_ranges,
    to_utf8_buffer,
    with_arrow_udf_columns,
)
from wardlight.llm.prefix_table import PrefixTableEncoder

SPACE_MARK = "▁"

# Each task clears its cache of encoded fragments once it exceeds this many characters.
_MAX_CACHED_CHARACTERS = 3_000_000
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: normal piece ids and scores, the 256 byte fallback ids, and each id's surface form."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file, by default `piece_bpe_32k.model` in `$TOKENIZER_DIR`. Executors needn't have it.

    It must be a BPE model with byte fallback that doesn't normalise text; any other is refused.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    proto = ModelProto.FromString(model_path.read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids = {
        entry.piece: piece_id
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == piece_types.NORMAL
    }
    if (
        trainer.model_type != TrainerSpec.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in proto.pieces
        )
        or not set("".join(ids)) <= ids.keys()
    ):
        raise ValueError(f"{model_path} isn't a plain BPE model with byte fallback.")

    def get_surface_bytes(entry) -> bytes:
        if entry.type == piece_types.BYTE:
            return bytes([int(entry.piece[1:-1], 16)])
        text = {piece_types.CONTROL: "", piece_types.UNKNOWN: trainer.unk_surface}.get(
            entry.type, entry.piece
        )
        return text.replace(SPACE_MARK, " ").encode()

    piece_to_id = {entry.piece: piece_id for piece_id, entry in enumerate(proto.pieces)}
    return PieceModel(
        ids=ids,
        scores={piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()},
        byte_ids=[piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        surfaces=[get_surface_bytes(entry) for entry in proto.pieces],
        adds_space=normalizer.add_dummy_prefix,
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column of token ids, without BOS or EOS tokens. Null or empty text gives an empty array."""
    codec = Codec(model)
    return with_arrow_udf_columns(
        docs, lambda texts: {"ids": codec.encode(texts)}, "ids array<int>"
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids are skipped, a null array gives '', and invalid ids raise."""
    codec = Codec(model)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                codec.decode(ids[start:end])
                for start, end in iter_chunk_ranges(pc.list_value_length(ids))
            ]
        )

    return df.withColumn(
        "decoded", decode(array_compact(coalesce("ids", array())).cast("array<int>"))
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids` and the round-tripped text `decoded`, which shows what encoding preserves, in a single UDF pass."""
    codec = Codec(model)

    def round_trip(texts: pa.Array) -> dict:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return with_arrow_udf_columns(docs, round_trip, "ids array<int>, decoded string")


class Codec:
    """Encodes and decodes chunks within a task. Lookup tables are built lazily on the executor."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._encoder: PrefixTableEncoder | None = None
        self._remembered: dict[bytes, bytes] = {}
        self._characters = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        prefix = SPACE_MARK * self._model.adds_space
        escaped_texts = [
            text and prefix + text.replace(" ", SPACE_MARK)
            for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(escaped_texts).encode("utf-32-le"), np.uint32
        )
        text_starts = np.cumsum([0, *map(len, escaped_texts)])

        char_to_code, can_merge = self._adjacency
        codes = char_to_code.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~can_merge.take(codes[:-1] * len(can_merge) + codes[1:])
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = pc.dictionary_encode(slice_bytes(code_points, 4 * boundaries))
        packed_ids, offsets = to_utf8_buffer(
            self._packed_ids(fragments.dictionary.to_pylist()).take(fragments.indices)
        )
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(boundaries, text_starts)] // 4,
            np.frombuffer(packed_ids, np.int32),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        content, offsets = to_utf8_buffer(self._surfaces.take(flat_ids))
        control_indices = np.flatnonzero(np.diff(offsets) == 0)
        texts = []
        for row_start, row_end in pairwise(
            (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        ):
            # Control tokens produce no output, but a UTF-8 sequence cannot span one, so decode each side separately.
            boundaries = offsets[
                [
                    row_start,
                    *control_indices[
                        slice(*np.searchsorted(control_indices, [row_start, row_end]))
                    ],
                    row_end,
                ]
            ].tolist()
            text = "".join(
                _decode_utf8(content[start:end]) for start, end in pairwise(boundaries)
            )
            first_piece_idx = np.searchsorted(offsets, boundaries[0], "right") - 1
            has_dummy_prefix = (
                self._model.adds_space
                and text[:1] == " "
                and flat_ids[first_piece_idx] in self._ordinary_ids
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())

    def _packed_ids(self, fragments: list[bytes]) -> pa.Array:
        """Return the token ids of each UTF-32 fragment, packed as the bytes of an int32 array."""
        if self._encoder is None or self._characters > _MAX_CACHED_CHARACTERS:
            self._encoder, self._remembered, self._characters = (
                PrefixTableEncoder(self._model.scores),
                {},
                0,
            )
        for fragment in fragments:
            if fragment not in self._remembered:
                text = fragment.decode("utf-32-le")
                if text[0] in self._model.ids:
                    ids = [
                        self._model.ids[piece] for piece in self._encoder.encode(text)
                    ]
                else:
                    ids = [self._model.byte_ids[byte] for byte in text.encode()]
                self._remembered[fragment] = np.array(ids, np.int32).tobytes()
                self._characters += len(text)
        return pa.array(
            [self._remembered[fragment] for fragment in fragments], pa.large_binary()
        )

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """Dense codes for the characters of multi-character pieces (0 for all others), and their adjacency matrix."""
        pairs = {
            pair for piece in self._model.ids for pair in pairwise(map(ord, piece))
        }
        pairs = np.array([*pairs], np.intp).reshape(-1, 2)
        alphabet = np.unique(pairs)
        char_to_code = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        char_to_code[alphabet] = np.arange(1, len(alphabet) + 1)
        can_merge = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        can_merge[char_to_code[pairs[:, 0]], char_to_code[pairs[:, 1]]] = True
        return char_to_code, can_merge

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.large_binary())

    @cached_property
    def _ordinary_ids(self) -> set[int]:
        return set(self._model.ids.values())


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("�", content.decode(errors="surrogateescape"))
