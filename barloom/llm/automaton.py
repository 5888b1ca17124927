"""A suffix automaton, built within a single task for one shard of passages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Sentinel between passages. Words are never empty, so a match can't cross a passage boundary.
SEPARATOR = b""


class SuffixAutomaton:
    """Matches word sequences that occur at least twice in the given passages.

    Args:
        passages: Each passage's words, and whether the passage itself occurs more than once.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], bool]]) -> None:
        transitions: list[dict[bytes, int]] = [{}]
        suffix_link = [-1]
        length = [0]
        is_repeated = [True]
        last = 0
        for words, has_duplicates in passages:
            for word in (*words, SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                length.append(length[state] + 1)
                is_repeated.append(has_duplicates)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_link[state]
                if state < 0:
                    suffix_link.append(0)
                elif length[target] == length[state] + 1:
                    suffix_link.append(target)
                    is_repeated[target] = True
                else:
                    clone = last + 1
                    transitions.append(transitions[target].copy())
                    length.append(length[state] + 1)
                    is_repeated.append(True)
                    suffix_link += clone, suffix_link[target]
                    suffix_link[target] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = suffix_link[state]
        self._moves = transitions
        self._link = suffix_link
        self._length = length
        self._repeated = is_repeated

    def repeated_spans(self, words: Sequence[bytes], min_words: int) -> list[int]:
        """Return the merged spans of repeated sequences of at least ``min_words``, as [start, end, start, end, ...].

        Scans the words once, tracking the matching statistic: the length of the longest repeated sequence
        that ends at the current word.
        """
        transitions = self._moves
        suffix_link = self._link
        length = self._length
        is_repeated = self._repeated
        bounds: list[int] = []
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (target := transitions[state].get(word)) is None and state:
                state = suffix_link[state]
                match_length = length[state]
            if target is None:
                continue
            if is_repeated[target]:
                state, match_length = target, match_length + 1
            else:
                state = suffix_link[target]
                match_length = length[state]
            if match_length >= min_words:
                if bounds and end - match_length <= bounds[-1]:
                    bounds[-1] = end
                else:
                    bounds += end - match_length, end
        return bounds
