"""Binary file format of a token shard. All integers are little-endian.

========================  ========================================================================================
Header, 32 bytes          ``EFTOKEN1``, file size (8), token count (8), bytes per token (4), CRC-32 of the body (4)
Token ids                 All documents concatenated: 2 bytes per id if every id fits, otherwise 4
Boundaries                Elias-Fano: start offset of each document, then the end offset of the last
Document ids              First id as a signed integer (8), then Elias-Fano: each id's offset from the first
========================  ========================================================================================

Documents with a null id come last and have no entry in the document ids section.
"""

import struct
import zlib
from dataclasses import dataclass

import numpy as np

from cabmeter.llm.token_files.elias_fano import EliasFano

_MAGIC = b"EFTOKEN1"
_HEADER = struct.Struct("<8sQQII")


def encode_shard(
    token_ids: np.ndarray, boundaries: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    """Serialize token ids, document boundary offsets and sorted document ids into a shard."""
    packed_tokens = token_ids.astype(
        "<u2" if token_ids.max(initial=0) < 2**16 else "<u4"
    )
    first_id = doc_ids[:1].astype("<i8") if len(doc_ids) else np.zeros(1, "<i8")
    id_offsets = (doc_ids.astype(np.int64) - first_id).view(np.uint64)
    body = b"".join(
        (
            packed_tokens,
            EliasFano.of(boundaries).to_bytes(),
            first_id,
            EliasFano.of(id_offsets).to_bytes(),
        )
    )
    return (
        _HEADER.pack(
            _MAGIC,
            _HEADER.size + len(body),
            len(token_ids),
            packed_tokens.itemsize,
            zlib.crc32(body),
        )
        + body
    )


@dataclass(frozen=True)
class TokenShard:
    """A view of a shard file. Training code can memory-map it for random access to documents, without Spark."""

    ids: np.ndarray
    boundaries: EliasFano
    first_doc_id: np.ndarray
    above_first: EliasFano

    @classmethod
    def open(cls, path: str) -> "TokenShard":
        """Memory-map a local shard file."""
        return cls.read(np.memmap(path, np.uint8, mode="r"))

    @classmethod
    def read(cls, buffer: bytes | np.ndarray, verify: bool = False) -> "TokenShard":
        """Parse a shard. Raise ``ValueError`` on a wrong magic number, size or (with ``verify``) checksum."""
        buffer = np.frombuffer(buffer, np.uint8)
        header, body = np.split(buffer, [_HEADER.size])
        magic, size, token_count, width, checksum = _HEADER.unpack(
            header.tobytes().ljust(_HEADER.size)
        )
        if (
            magic != _MAGIC
            or size != len(buffer)
            or verify
            and zlib.crc32(body) != checksum
        ):
            raise ValueError("This isn't an intact token file")
        boundaries, rest = EliasFano.read(body[token_count * width :])
        id_offsets, _ = EliasFano.read(rest[8:])
        return cls(
            body[: token_count * width].view(f"<u{width}"),
            boundaries,
            rest[:8].view("<i8"),
            id_offsets,
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        start, stop = self.boundaries.select(number, number + 2).tolist()
        return self.ids[start:stop]

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the document ids at indices ``[start, stop)``, with None for missing ids."""
        id_count = self.above_first.count
        non_null_ids = (
            self.above_first.select(min(start, id_count), min(stop, id_count)).view(
                np.int64
            )
            + self.first_doc_id
        )
        return non_null_ids.tolist() + [None] * (stop - start - len(non_null_ids))
