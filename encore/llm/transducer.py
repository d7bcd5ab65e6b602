"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes. This defines a nondeterministic transducer that branches on where the current token
starts. A deterministic state holds the bytes read but not yet emitted, and represents all remaining
candidate tokenisations. Tokens are emitted as soon as they are a common prefix of all candidates, so
the lookahead depends on the vocabulary and not on the input length.
"""

import math

ID_BYTES = 4

# To bound memory, the transition cache is cleared when it reaches this size and rebuilt on demand.
MAX_TRANSITIONS = 340_000

_START_STATE = 0


class Transducer:
    """Maps bytes to token ids, serialised as little-endian unsigned 32-bit integers."""

    def __init__(
        self, ranks: dict[bytes, int], most_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._longest = max(map(len, ranks))
        self._most_transitions = most_transitions
        self._transitions: dict[int, tuple[bytes, int]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as token ids. A piece found in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return self._id(piece)
        emitted, pending = self.read(piece)
        return emitted + self._spell(pending)

    def read(self, data: bytes) -> tuple[bytes, bytes]:
        """Run from the start state and return the ids that further input cannot change, plus the pending bytes."""
        get_transition = self._transitions.get
        state = _START_STATE
        output = []
        for byte in data:
            ids, state = get_transition(state | byte) or self._determinise(state, byte)
            output.append(ids)
        return b"".join(output), self._pending[state >> 8]

    def _id(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(ID_BYTES, "little")

    def _forget(self) -> None:
        self._transitions.clear()
        self._pending = [b""]
        self._states = {b"": _START_STATE}
        self._spellings = {b"": b""}
        self._neighbours: dict[bytes, bool] = {}
        self._tokens: dict[bytes, bytes] = {b"": b""}

    def _determinise(self, state: int, byte: int) -> tuple[bytes, int]:
        """Build one transition. States are multiples of 256, so a state and a byte pack into one cache key."""
        data = self._pending[state >> 8] + bytes([byte])
        cache_full = len(self._transitions) >= self._most_transitions
        if cache_full:
            self._forget()
        common_prefix = self._spell(data)
        for start in range(max(0, len(data) - self._longest), len(data)):
            if common_prefix and data[start:] in self._unfinished:
                candidate = self._spell(data[:start])
                while not candidate.startswith(common_prefix):
                    common_prefix = common_prefix[:-ID_BYTES]
        consumed = sum(
            len(self._tokens[common_prefix[i : i + ID_BYTES]])
            for i in range(0, len(common_prefix), ID_BYTES)
        )
        transition = common_prefix, self._state(data[consumed:])
        if not cache_full:
            self._transitions[state | byte] = transition
        return transition

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
        return self._states[pending]

    def _spell(self, data: bytes) -> bytes:
        """Encode ``data`` as a complete input, using the only candidate whose last token may follow the rest."""
        if data not in self._spellings:
            for start in range(max(0, len(data) - self._longest), len(data)):
                if (token := data[start:]) in self._ranks:
                    prefix_ids = self._spell(data[:start])
                    last_id = self._id(token)
                    self._tokens[last_id] = token
                    if self._may_follow(prefix_ids[-ID_BYTES:], last_id):
                        self._spellings[data] = prefix_ids + last_id
                        break
        return self._spellings[data]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Check whether BPE merges reproduce exactly these two tokens from their bytes. ``left`` may be empty."""
        if left + right not in self._neighbours:
            tokens = [self._tokens[token_id] for token_id in (left, right) if token_id]
            self._neighbours[left + right] = self._merge(b"".join(tokens)) == tokens
        return self._neighbours[left + right]

    def _merge(self, data: bytes) -> list[bytes]:
        parts = [data[i : i + 1] for i in range(len(data))]
        while ranks := [
            self._ranks.get(left + right, math.inf)
            for left, right in zip(parts, parts[1:])
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts
