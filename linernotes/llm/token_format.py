"""File format for token ids, bit-packed at the minimum width their vocabulary requires.

All numbers are little-endian. The file contains, in order:

* blocks of ``block_ids`` ids of ``width`` bits each, LSB first, with every block byte-aligned;
* the byte offset of each block, followed by the end offset of the last block, as int64;
* the token offset of each document, followed by the total token count, as int64;
* the document ids as int64, followed by a null mask of one byte per document (1 means null);
* the footer: ``width``, ``block_ids``, the block count, the document count and ``MAGIC``.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from linernotes.llm.tokens import ID_TYPE

MAGIC = b"LNTOKEN1"
BLOCK_IDS = 1 << 16

_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
# Eight ids of any width fill a whole number of bytes.
_IDS_PER_GROUP = 8


def _iter_byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte, shift)`` for every byte overlapped by each id in a group.

    ``shift`` is the byte's bit offset from the start of the id and may be negative.
    """
    for lane in range(_IDS_PER_GROUP):
        for byte in range(lane * width // 8, ((lane + 1) * width + 7) // 8):
            yield lane, byte, byte * 8 - lane * width


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the ids into ``width`` bits each, padding the output to a byte boundary."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"id {ids.max()} does not fit into {width} bits")
    lanes = (
        np.pad(ids.astype(ID_TYPE), (0, -len(ids) % _IDS_PER_GROUP))
        .reshape(-1, _IDS_PER_GROUP)
        .T.copy()
    )
    packed = np.zeros((width, lanes.shape[1]), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(width):
        packed[byte] |= (
            lanes[lane] >> shift if shift >= 0 else lanes[lane] << -shift
        ).astype(np.uint8)
    return packed.T.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    padded = np.frombuffer(data + bytes(-len(data) % width), np.uint8)
    packed = padded.reshape(-1, width).T.astype(ID_TYPE, order="C")
    lanes = np.zeros((_IDS_PER_GROUP, packed.shape[1]), ID_TYPE)
    for lane, byte, shift in _iter_byte_overlaps(width):
        lanes[lane] |= packed[byte] << shift if shift >= 0 else packed[byte] >> -shift
    return (lanes & (1 << width) - 1).T.ravel()[:count]


def write_token_file(
    file: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    width: int,
    block_ids: int = BLOCK_IDS,
) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs block by block and return the document and token counts."""
    doc_ids, starts, block_offsets = [], [0], [0]
    pending, n_written = [np.empty(0, ID_TYPE)], 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_ids):
            n_bytes = file.write(pack_bits(ids[start : start + block_ids], width))
            block_offsets.append(block_offsets[-1] + n_bytes)

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        starts.append(starts[-1] + len(ids))
        pending.append(ids)
        if n_to_flush := (starts[-1] - n_written) // block_ids * block_ids:
            buffer = np.concatenate(pending)
            write_blocks(buffer[:n_to_flush])
            pending = [buffer[n_to_flush:]]
            n_written = n_written + n_to_flush
    write_blocks(np.concatenate(pending))
    file.write(
        np.array(block_offsets + starts + [i or 0 for i in doc_ids], "<i8").tobytes()
    )
    file.write(bytes(doc_id is None for doc_id in doc_ids))
    file.write(
        struct.pack(
            _FOOTER_FORMAT,
            width,
            block_ids,
            len(block_offsets) - 1,
            len(doc_ids),
            MAGIC,
        )
    )
    return len(doc_ids), starts[-1]


class TokenFile:
    """Random-access reader for an open token file. Blocks are read on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.width, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        n_entries = n_blocks + 2 * n_docs + 2
        index = file.read_at(
            8 * n_entries + n_docs, footer_offset - 8 * n_entries - n_docs
        )
        entries = np.frombuffer(index, "<i8", n_entries)
        sections = np.split(entries, [n_blocks + 1, n_entries - n_docs])
        self._block_offsets, self.starts, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[8 * n_entries :], bool)
        )
        self._file = file

    def _block(self, index: int) -> np.ndarray:
        start, stop = self._block_offsets[index : index + 2].tolist()
        return unpack_bits(
            self._file.read_at(stop - start, start), self.width, self._block_ids
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)`` in this file."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at ``index`` in this file."""
        return self.ids(*self.starts[index : index + 2].tolist())
