"""Streaming byte-pair encoding and decoding, implemented as state machines with bounded buffers.

If every merge comes after the merges that produce its inputs, the merge list has a finite
lookahead: bytes further than that past a token cannot change it (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). A fixed-size window can therefore encode words of any length.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

_END = -1


def sufficient_lookahead(merges: Sequence[tuple[int, int, int]]) -> int:
    """Return an upper bound on how many symbols after a token can change it.

    `merges` holds (left, right, result) tuples in rank order. Tokens beyond the known input are
    unstable. A merge propagates instability from its right input to its left input and its result,
    and only later merges can propagate it further. `lookahead` tracks the maximum distance from
    the end of the input at which each token can start and still be unstable.
    """
    merged_tokens = {result for _, _, result in merges}
    lengths: dict[int, int] = {}
    lookahead: dict[int, int] = {}
    for left, right, result in merges:
        if result in lengths or any(
            p in merged_tokens and p not in lengths for p in (left, right)
        ):
            raise ValueError(
                "every token must be made once, and before any merge uses it"
            )
        lengths[result] = lengths.get(left, 1) + lengths.get(right, 1)
        propagated = lookahead.get(right, 0) + lengths.get(left, 1)
        lookahead[left] = lookahead[result] = max(lookahead.get(left, 0), propagated)
    return max(lookahead.values(), default=0)


@dataclass(frozen=True)
class Encoder:
    """Streaming BPE encoder for words represented as one character per byte.

    `ranks[left][right]` is a pair's merge rank, and `results[rank]` is the merged token. `symbols`
    maps each byte to its token, and `final_symbols` maps it to its end-of-word token. `window` is
    the buffer size in bytes and must be at least `lookahead + max(token_bytes)`.
    """

    ranks: Sequence[dict[int, int]]
    results: Sequence[int]
    symbols: Mapping[str, int]
    final_symbols: Mapping[str, int]
    token_bytes: Sequence[int]
    lookahead: int
    window: int

    def stream(self, word: str) -> Iterator[int]:
        """Yield each token once the `lookahead` bytes after it have been read.

        Encoding resumes after the last emitted token, since no merge crosses a token boundary.
        """
        position, window = 0, self.window
        while len(word) - position > window:
            stable_until = position + window - self.lookahead
            buffer = [self.symbols[byte] for byte in word[position : position + window]]
            for token in self.merged(buffer):
                if position + self.token_bytes[token] > stable_until:
                    break
                position += self.token_bytes[token]
                yield token
        remaining = [self.symbols[byte] for byte in word[position:-1]]
        yield from self.merged([*remaining, self.final_symbols[word[-1]]])

    def merged(self, symbols: list[int]) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        merge_ranks = self.ranks
        results = self.results
        no_merge = len(self.results)
        tokens = [*symbols, _END]
        ranks = [
            merge_ranks[left].get(right, no_merge)
            for left, right in zip(symbols, tokens[1:])
        ]
        while (rank := min(ranks)) != no_merge:
            i = ranks.index(rank)
            del tokens[i], ranks[i]
            tokens[i] = token = results[rank]
            ranks[i] = merge_ranks[token].get(tokens[i + 1], no_merge)
            if i:
                ranks[i - 1] = merge_ranks[tokens[i - 1]].get(token, no_merge)
        return tokens[:-1]


def decode_stream(
    chunks: Iterable[Iterable[int]], id_to_bytes: Mapping[int, bytes]
) -> Iterator[str]:
    """Incrementally decode chunks of token IDs to text, skipping unknown IDs.

    A token may end mid-character. Those trailing bytes (at most three) are the only state carried
    over to the next chunk. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for tokens in chunks:
        yield decoder.decode(b"".join(map(id_to_bytes.get, tokens, repeat(b""))))
    yield decoder.decode(b"", final=True)
