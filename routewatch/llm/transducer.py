"""Byte-level BPE as a lazily determinised transducer, and the reverse, streaming.

Greedy pair merging looks at a whole piece of text before it settles on a token.
The same result can be read off from left to right. A sequence of tokens is what
merging produces exactly when every two neighbours stay apart if merged on their
own, so each prefix of a piece has at most one encoding that can still continue.
A state of the transducer holds, for every place where the current token may have
begun, the token before it and the node of the vocabulary trie reached since. Reading
a byte moves every such hypothesis and names the token, if any, that ends there. Tokens
before the place where all hypotheses meet are certain and can be emitted. The longest
vocabulary entry bounds how far back a hypothesis can begin, and so the lookahead.

States are made when first reached and kept in a table of bounded size, which is
emptied when full: memory stays bounded and the output never depends on it.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator

#: The split pattern of the 50k byte-level vocabulary; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary from the text of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


#: Above every rank: the pair is not in the vocabulary.
NEVER = 1 << 60


def lowest_pair(parts: list[bytes], ranks: dict[bytes, int]) -> int:
    """Place of the neighbouring pair that merges next (leftmost on ties), or -1."""
    best, at = NEVER, -1
    for i in range(len(parts) - 1):
        rank = ranks.get(parts[i] + parts[i + 1], NEVER)
        if rank < best:
            best, at = rank, i
    return at


class State(dict):
    """The moves from one state by byte, each found when first asked for: the next state, and the token that ends there.

    ``open`` has its hypotheses as (token before, trie node).
    """

    __slots__ = ("find", "open")

    def __init__(self, hypotheses: tuple, find: Callable[[tuple, int], tuple]):
        super().__init__()
        self.open, self.find = hypotheses, find

    def __missing__(self, byte: int) -> tuple:
        move = self[byte] = self.find(self.open, byte)
        return move


class Encoder:
    """Encodes single pieces (matches of the split pattern) into token ids."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 400_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._length = {rank: len(token) for token, rank in ranks.items()}
        self.max_states = max_states
        self.emit_every = 8 * max(map(len, ranks), default=1)
        self._apart: dict[tuple[int, int], bool] = {}
        self._built: dict[int, tuple] = {}
        self._trie: list[dict[int, int]] = [{}]
        self._ends: list[int] = [-1]
        self._depth: list[int] = [0]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                nxt = self._trie[node].get(byte)
                if nxt is None:
                    nxt = len(self._trie)
                    self._trie.append({})
                    self._ends.append(-1)
                    self._depth.append(self._depth[node] + 1)
                    self._trie[node][byte] = nxt
                node = nxt
            self._ends[node] = rank
        self._reset()

    def _reset(self) -> None:
        start = ((-1, 0),)
        self.start = State(start, self._move)
        self._states = {start: self.start}

    def forget(self) -> None:
        """Free what was learned from the texts so far."""
        self._reset()
        self._apart.clear()
        self._built.clear()

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes], bool]:
        """The parts at the token's left and at its right end as merging builds it up from
        bytes, and whether merging the token's own bytes gives the token back."""
        known = self._built.get(token)
        if known is None:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                at = lowest_pair(parts, self.ranks)
                if at < 0:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    left.append(parts[0])
                if at == len(parts) - 1:
                    right.append(parts[-1])
            known = self._built[token] = (left, right, len(parts) == 1)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens, merged on their own, come out as these two.

        Both grow from bytes side by side; they stay apart unless, at some moment, the
        pair across their border ranks before the next merge on either side.
        """
        if left < 0:
            return self._edges(right)[2]
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            known = self._apart[(left, right)] = self._never_cross(self._edges(left), self._edges(right))
        return known

    def _never_cross(self, left: tuple, right: tuple) -> bool:
        if not (left[2] and right[2]):
            return False
        rank, ends, starts = self.ranks.get, left[1], right[0]
        i = j = 0
        while True:
            across = rank(ends[i] + starts[j], NEVER)
            grow_left = rank(ends[i + 1]) if i + 1 < len(ends) else NEVER
            grow_right = rank(starts[j + 1]) if j + 1 < len(starts) else NEVER
            if across < grow_left and across <= grow_right and across < NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _move(self, hypotheses: tuple, byte: int) -> tuple[State, int]:
        """The state after one more byte, and the token that ends with it (-1: none)."""
        trie, ends = self._trie, self._ends
        moved, found = [], -1
        for last, node in hypotheses:
            node = trie[node].get(byte)
            if node is not None:
                moved.append((last, node))
                if found < 0 <= ends[node] and self._stay_apart(last, ends[node]):
                    found = ends[node]
        if found >= 0:
            moved.append((found, 0))
        key = tuple(moved)
        target = self._states.get(key)
        if target is None:
            target = self._states[key] = State(key, self.start.find)
        return target, found

    def _emit(self, ended: list[int], state: State, out: list[int]) -> None:
        """Move the certain tokens from ``ended`` to ``out``.

        ``ended`` has the token that ends at each byte read since the last certain one.
        """
        length = len(ended)
        open_at = {length - self._depth[node] for _, node in state.open}
        while len(open_at) > 1:  # follow the latest one back until all have met
            latest = max(open_at)
            open_at.remove(latest)
            open_at.add(latest - self._length[ended[latest - 1]])
        certain = open_at.pop()
        self._read_back(ended, certain, out)
        del ended[:certain]

    def _read_back(self, ended: list[int], at: int, out: list[int]) -> None:
        """Append the tokens up to a place, each found where the one after it begins."""
        tokens, length = [], self._length
        while at:
            token = ended[at - 1]
            tokens.append(token)
            at -= length[token]
        tokens.reverse()
        out += tokens

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself in the vocabulary is one token."""
        token = self.ranks.get(piece)
        if token is not None:
            return [token]
        if len(self._states) > self.max_states:
            self._reset()
        state, ended, out = self.start, [], []
        for at in range(0, len(piece), self.emit_every):
            if at:
                self._emit(ended, state, out)
            for byte in piece[at:at + self.emit_every]:
                state, token = state[byte]
                ended.append(token)
        self._read_back(ended, len(ended), out)
        return out


class Words(dict):
    """Token ids of words that follow a space. Unknown ones are encoded when asked for.

    The table holds two generations of up to ``most`` words. When the younger one is full
    it becomes the older one, which is dropped then, so frequent words stay. What is not a
    word between two spaces (nothing, or with white space at an end) is a KeyError.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(" " + word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts; words seen before come from a table of bounded size.

    The split pattern lets a space begin a match but never end one that holds anything
    else. A text can therefore be cut before every single space between two characters
    that are not white space, and each part encoded by itself.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_words: int = 250_000):
        import regex

        self.split = regex.compile(pattern).findall
        self.encoder = Encoder(ranks)
        self.words = Words(self._pieces, max_words)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        part, *words = text.split(" ")
        if part and not part[-1].isspace():
            try:
                return self._pieces(part) + b"".join(map(self.words.__getitem__, words))
            except KeyError:
                pass
        out = []
        for word in words:
            if part and word and not (part[-1].isspace() or word[0].isspace()):
                out.append(self._part(part))
                part = ""
            part = f"{part} {word}"
        out.append(self._part(part))
        return b"".join(out)

    def forget(self) -> None:
        """Free what was learned from the texts so far."""
        self.words.clear()
        self.words.older = {}
        self.encoder.forget()

    def _part(self, part: str) -> bytes:
        if part[:1] == " ":
            try:
                return self.words[part[1:]]
            except KeyError:
                pass
        return self._pieces(part)

    def _pieces(self, part: str) -> bytes:
        encode = self.encoder.encode_piece
        return array("I", [i for piece in self.split(part) for i in encode(piece.encode("utf-8", "replace"))]).tobytes()


class Decoder:
    """Decodes token ids chunk by chunk: bytes at once, text as soon as its characters are complete."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def to_bytes(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))

    def stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of each chunk of ids; bytes of an unfinished character wait for the next chunk.

        Bytes that cannot become a character turn into U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield machine.decode(self.to_bytes(ids))
        yield machine.decode(b"", True)
