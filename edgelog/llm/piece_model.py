"""Parser for the vocabulary and settings of a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values defined by the file format: model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces, scores and piece types, indexed by id, and its normalisation settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    unknown_text: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @property
    def user_defined(self) -> list[str]:
        """The pieces, such as chat markers, that are never normalised or split, longest first."""
        user_pieces = (
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        )
        return sorted(user_pieces, key=len, reverse=True)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model file on the driver. The model is serialized to executors with the job."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting unsupported settings that affect encoding."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (2, 3, 5)
        )
        model = cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            algorithm=trainer.get(3, UNIGRAM),
            unknown_text=trainer.get(
                44, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, True)),
            remove_extra_spaces=bool(normalizer.get(4, True)),
        )
        unsupported = {
            "word and character models": model.algorithm not in (UNIGRAM, BPE),
            "unused pieces": UNUSED in model.kinds,
            "user-defined unigram pieces": model.algorithm == UNIGRAM
            and model.user_defined,
            "user-defined pieces with unescaped spaces": " "
            in "".join(model.user_defined),
            "models without an unknown piece": UNKNOWN not in model.kinds,
            "spaces as suffixes or unescaped": trainer.get(24)
            or not normalizer.get(5, True),
            "denormalisation rules": denormalizer.get(2),
        }
        for feature in filter(unsupported.get, unsupported):
            raise ValueError(f"{feature} are not supported")
        return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the ``(field_number, value)`` pairs of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
