"""Compressing token ids with an adaptive range coder that mixes three orders of context.

For every id there are three predictions: the id that last followed the two
ids before it, the id that last followed the one before it, and the
frequencies of all ids so far. How much of the code space each prediction gets
is learnt from how often it was right when it was as sure as now. The id is
then narrowed down by arithmetic coding.

Ids are cut into blocks. Each block starts from nothing and carries a checksum
of its ids, so that it can be read, checked and lost alone. A block is cut into
runs that are coded side by side, one id of each at a time, and that all learn
from each other. So are the runs of many blocks, which learn only within theirs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

#: Ids of a block and of a run.
BLOCK_IDS, RUN_IDS = 1 << 15, 1 << 8
#: Blocks coded side by side, which bounds the memory.
SIDE_BY_SIDE = 32
MAGIC = b"IDS2"
_FILE, _BLOCK = struct.Struct("<4sIII"), struct.Struct("<II")

#: Bits of the parts of the code space: for the choice of a prediction, and for the frequencies.
CHOICE_BITS, SLOT_BITS = 10, 14
PAIR_BITS, SINGLE_BITS = 14, 12
_CHOICES, _SLOTS = 1 << CHOICE_BITS, 1 << SLOT_BITS
#: Low end and width of the code space are whole numbers of up to 48 bits, for which floating point is exact and fast.
_WIDEST, _LEAST, _WORD = 2.0 ** 48, 2.0 ** 32, 2.0 ** 16
_PART, _LAST_PLACE = 2.0 ** -(CHOICE_BITS + SLOT_BITS), 2.0 ** (CHOICE_BITS + SLOT_BITS) - 1
#: Steps after which the shares of the predictions are set anew.
_SHARE_STEPS = 8
#: Start and, from bit 16, size of the part of the frequencies that all slots make up.
_ALL_SLOTS = np.uint32(_SLOTS << 16)


class Predictions:
    """What comes next in each of several runs, learnt from the ids so far of all runs of its block.

    Masks are multiplied with, since choosing between arrays by a condition takes several times as long.
    """

    def __init__(self, runs: np.ndarray, vocabulary: int):
        """``runs`` has the number of runs of each block."""
        blocks, self.vocabulary = len(runs), vocabulary
        self.ends = np.cumsum(runs)
        block = np.repeat(np.arange(blocks), runs)
        self.pair_part, self.single_part = block << PAIR_BITS, block << SINGLE_BITS
        self.choice_part, self.slot_part = block << 5, block << SLOT_BITS
        # Each entry holds the id that came last in a context and, in two bits, how often it did in a row.
        self.pairs = np.zeros(blocks << PAIR_BITS, np.uint32)
        self.singles = np.zeros(blocks << SINGLE_BITS, np.uint32)
        self.right = np.tile([1, 1, 2, 0], (blocks << 5, 1))
        self.found: list[np.ndarray] = []
        self.last = self.older = np.zeros(len(block), np.uint32)
        self._set_shares()

    def _set_shares(self) -> None:
        if self.found:
            self.right += np.bincount(np.concatenate(self.found), minlength=self.right.size).reshape(-1, 4)
            self.found.clear()
        sizes = np.zeros(self.right.shape)
        sizes[:, :2] = 1 + np.floor(self.right[:, :2] * (_CHOICES - 3.0) / self.right.sum(1, keepdims=True))
        sizes[:, 2] = _CHOICES - sizes[:, 0] - sizes[:, 1]
        starts = np.zeros(sizes.shape)
        starts[:, 1], starts[:, 2] = sizes[:, 0] * _SLOTS, (sizes[:, 0] + sizes[:, 1]) * _SLOTS
        self.share_size, self.share_start = sizes.reshape(-1), starts.reshape(-1)

    def look(self) -> None:
        """Find the predictions for the next id of each run, and where their shares of the code space are listed."""
        self.at_pair = self.pair_part + (self.last * np.uint32(40503) + self.older & (1 << PAIR_BITS) - 1)
        self.at_single = self.single_part + (self.last & (1 << SINGLE_BITS) - 1)
        pair, single = self.pairs[self.at_pair], self.singles[self.at_single]
        self.by_pair, self.by_single = pair >> 2, single >> 2
        self.pair_sure, self.single_sure = pair & 3, single & 3
        same = self.by_pair == self.by_single
        self.at_share = self.choice_part + (self.pair_sure << 3 | self.single_sure << 1 | same) << 2

    def span(self, choice: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the next id's part of the code space: the whole share of a prediction, or some slots."""
        self.found.append(self.at_share + choice)
        start, size = self.share_start[self.found[-1]], self.share_size[self.found[-1]]
        slots = slots * (choice >> 1) + _ALL_SLOTS
        return start + (slots & 0xFFFF) * size, (slots >> 16) * size

    def learn(self, ids: np.ndarray) -> None:
        """Take in the next id of each run."""
        if len(self.found) == _SHARE_STEPS:
            self._set_shares()
        seen = ids << 2
        self.pairs[self.at_pair] = seen + np.minimum(self.pair_sure + 1, 3) * (self.by_pair == ids)
        self.singles[self.at_single] = seen + np.minimum(self.single_sure + 1, 3) * (self.by_single == ids)
        self.older, self.last = self.last, ids

    def frequencies(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Known ids of each block, their slots and how many, from the ids so far with a column for each run.

        Slots are given as start and, from bit 16, size, less those of all slots. The first entry stands for all
        ids not known yet.
        """
        for some in np.split(ids, self.ends[:-1], axis=1):
            counts = np.bincount(some.reshape(-1))
            known = np.flatnonzero(counts != 0)
            if len(known) > _SLOTS // 4:
                # The most frequent ones, and of equally frequent ones the least.
                known = np.sort(np.partition(known - (counts[known] << 32), _SLOTS // 4)[:_SLOTS // 4] & 0xFFFFFFFF)
            total = max(some.size, 1)
            new = max(16, _SLOTS * len(known) // (4 * total))
            sizes = 1 + counts[known] * (_SLOTS - new - len(known)) // total
            sizes = np.concatenate([[_SLOTS - sizes.sum()], sizes])
            slots = (np.cumsum(sizes) - sizes + (sizes << 16)).astype(np.uint32) - _ALL_SLOTS
            yield np.concatenate([[self.vocabulary], known]).astype(np.uint32), slots, sizes


def _counts_at(step: int) -> bool:
    """Whether frequencies are taken anew before this step: at first, and when there are four times as many ids."""
    return step & step - 1 == 0 and step.bit_length() % 2 == 1 or step == 0


def _encode(ids: np.ndarray, runs: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The code words of each column of ``ids``, one after the other, and how many each has."""
    steps, lanes = ids.shape
    model = Predictions(runs, vocabulary)
    low, width = np.zeros(lanes), np.full(lanes, _WIDEST)
    # A word can pass 16 bits by a carry, which is passed on in the end.
    words = np.zeros((lanes, 4 * steps + 2), np.uint32)
    flat, first = words.reshape(-1), np.arange(lanes) * words.shape[1]
    at = first.copy()
    id_part = 2.0 ** -int(vocabulary).bit_length()
    slots, table = np.zeros_like(ids), np.zeros(vocabulary + 1, np.uint32)

    def put_out(out: np.ndarray) -> None:
        while len(out):
            word = np.floor(low[out] / _LEAST)
            flat[at[out]] = word
            at[out] += 1
            low[out] = (low[out] - word * _LEAST) * _WORD
            width[out] *= _WORD
            out = out[width[out] < _LEAST]

    for step in range(steps):
        if _counts_at(step):
            begin = 0
            for end, (known, some, _) in zip(model.ends, model.frequencies(ids[:step])):
                table[:] = some[0]
                table[known] = some
                part = np.s_[step:max(1, 4 * step), begin:end]
                slots[part] = table[ids[part]]
                begin = end
        now = ids[step]
        model.look()
        choice = (2 - (now == model.by_single).view(np.uint8)) * (now != model.by_pair)
        start, size = model.span(choice, slots[step])
        part = np.floor(width * _PART)
        low += part * start
        width = part * size
        # A word is written for each run, and stays where it is complete.
        full = (width < _LEAST).astype(np.float64)
        word = np.floor(low * (1 / _LEAST))
        flat[at] = word
        at += full.astype(np.int64)
        more = full * (_WORD - 1) + 1
        low = (low - word * full * _LEAST) * more
        width *= more
        put_out(np.flatnonzero(width < _LEAST))
        new = np.flatnonzero((slots[step] & 0xFFFF == 0) & (choice == 2))
        if len(new):
            part = np.floor(width[new] * id_part)
            low[new] += part * now[new]
            width[new] = part
            put_out(new[part < _LEAST])
        model.learn(now)
    # Two more words tell the last id, whatever follows them.
    low = (low + 0xFFFF).astype(np.int64)
    flat[at], flat[at + 1] = low >> 32, low >> 16 & 0xFFFF
    n_words = at + 2 - first
    words = words[:, :n_words.max()]
    while (carries := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += carries[:, 1:]
    return words[np.arange(words.shape[1]) < n_words[:, None]].astype("<u2"), n_words


def _decode(words: np.ndarray, n_words: np.ndarray, steps: int, runs: np.ndarray, vocabulary: int) -> np.ndarray:
    """The columns of ids that :func:`_encode` turned into ``words``."""
    model = Predictions(runs, vocabulary)
    ids = np.zeros((steps, len(n_words)), np.uint32)
    at = np.cumsum(n_words) - n_words
    value, width = np.zeros(len(at)), np.full(len(at), _WIDEST)
    # The id and the slots of its own that each slot belongs to, in one number to be found at once.
    slots = np.zeros(len(runs) << SLOT_BITS, np.uint64)
    id_part = 2.0 ** -int(vocabulary).bit_length()

    # Only the last code and damaged ones end early. Whatever is read then, the checksum tells.
    def take_in(read: np.ndarray) -> None:
        while len(read):
            value[read] = value[read] * _WORD + words.take(at[read], mode="clip")
            at[read] += 1
            width[read] *= _WORD
            read = read[width[read] < _LEAST]

    for _ in range(3):
        value = value * _WORD + words.take(at, mode="clip")
        at += 1
    for step in range(steps):
        if _counts_at(step):
            for i, (known, some, sizes) in enumerate(model.frequencies(ids[:step])):
                slots[i << SLOT_BITS:i + 1 << SLOT_BITS] = np.repeat(known | some.astype(np.uint64) << 32, sizes)
        model.look()
        part = np.floor(width * _PART)
        place = np.minimum(np.floor(value / part), _LAST_PLACE)
        others = model.share_start[model.at_share + 2]
        by_others, by_pair = place >= others, place < model.share_start[model.at_share + 1]
        at_slot = model.slot_part + ((place - others) / model.share_size[model.at_share + 2]).astype(np.int64)
        known = slots.take(at_slot, mode="clip")
        some = (known >> 32).astype(np.uint32)
        now = (model.by_single + (model.by_pair - model.by_single) * by_pair
               + (known.astype(np.uint32) - model.by_single) * by_others)
        start, size = model.span(1 + by_others.view(np.uint8) - by_pair.view(np.uint8), some)
        value -= part * start
        width = part * size
        short = (width < _LEAST).astype(np.float64)
        more = short * (_WORD - 1) + 1
        value = value * more + words.take(at, mode="clip") * short
        width *= more
        at += short.astype(np.int64)
        take_in(np.flatnonzero(width < _LEAST))
        new = np.flatnonzero((some & 0xFFFF == 0) & by_others)
        if len(new):
            part = np.floor(width[new] * id_part)
            now[new] = np.minimum(np.floor(value[new] / part), vocabulary - 1)
            value[new] -= part * now[new]
            width[new] = part
            take_in(new[part < _LEAST])
        ids[step] = now
        model.learn(now)
    return ids


def _runs(lengths: np.ndarray, steps: int) -> np.ndarray:
    return -(-lengths // steps)


def encode(ids: np.ndarray, vocabulary: int, block_ids: int = BLOCK_IDS) -> bytes:
    """``ids``, all below ``vocabulary``, as blocks of ``block_ids``: a head, the size and checksum of each, the codes."""
    steps = max(1, min(RUN_IDS, block_ids, len(ids)))
    blocks = [ids[i:i + block_ids].astype("<u4") for i in range(0, len(ids), block_ids)]
    parts = [_FILE.pack(MAGIC, vocabulary, len(blocks), steps),
             *(_BLOCK.pack(len(block), zlib.crc32(block)) for block in blocks)]
    for i in range(0, len(blocks), SIDE_BY_SIDE):
        some = blocks[i:i + SIDE_BY_SIDE]
        runs = _runs(np.array([len(b) for b in some]), steps)
        # The last run of a block is filled up.
        rows = np.concatenate([np.pad(b, (0, n * steps - len(b))) for b, n in zip(some, runs)]).reshape(-1, steps)
        words, n_words = _encode(np.ascontiguousarray(rows.T), runs, vocabulary)
        parts += [n_words.astype("<u2").tobytes(), words.tobytes()]
    return b"".join(parts)


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` wrote. Raises ``ValueError`` for a damaged block."""
    magic, vocabulary, n_blocks, steps = _FILE.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    heads = np.frombuffer(data, "<u4", 2 * n_blocks, _FILE.size).reshape(-1, 2).astype(np.int64)
    at, out = _FILE.size + n_blocks * _BLOCK.size, []
    for i in range(0, n_blocks, SIDE_BY_SIDE):
        lengths, checksums = heads[i:i + SIDE_BY_SIDE].T
        runs = _runs(lengths, steps)
        n_words = np.frombuffer(data, "<u2", runs.sum(), at).astype(np.int64)
        at += 2 * len(n_words)
        words = np.frombuffer(data, "<u2", n_words.sum(), at)
        at += 2 * len(words)
        with np.errstate(over="ignore"):  # Damaged codes can pass any number.
            ids = _decode(words, n_words, steps, runs, vocabulary).T.astype("<u4").reshape(-1)
        for start, length, checksum in zip((np.cumsum(runs) - runs) * steps, lengths, checksums):
            block = ids[start:start + length]
            if zlib.crc32(block) != checksum:
                raise ValueError("a block of token ids is damaged")
            out.append(block)
    return np.concatenate(out) if out else np.zeros(0, "<u4")
