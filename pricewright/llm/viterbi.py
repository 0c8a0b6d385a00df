"""Streaming Viterbi segmentation of characters into subword pieces, without storing the full lattice."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from itertools import islice, pairwise

# Maps (previous piece, piece) to a transition score of at most 0. The previous piece is empty at the start of a path.
ScoreFunction = Callable[[str, str], float]

NEVER = -math.inf
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 17
PREFIX_CACHE_SIZE = 256
# Fields of a lattice node: its end boundary, the piece ending there, and a backpointer to the previous node.
BOUNDARY, PIECE, BACK = range(3)
# One entry per boundary where a partial match may start: its trie children, and the best path's score and last node.
Window = list[tuple[dict, float, list]]


def unigram_gain(log_probabilities: Mapping[str, float]) -> ScoreFunction:
    """Return the score function for a unigram model, where the best path is the most likely one."""
    unknown_score = min(log_probabilities.values()) - UNKNOWN_PENALTY
    return lambda previous, piece: log_probabilities.get(piece, unknown_score)


def merge_gain(priorities: Mapping[str, float]) -> ScoreFunction:
    """Return a score function that accepts only the BPE segmentation (merges applied by priority, leftmost first).

    It is the only segmentation in which re-encoding any two adjacent pieces in isolation yields the same pair
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    @cache
    def get_merge_states(piece: str) -> list[tuple[float, str, str]]:
        """Return (merge priority, first symbol, last symbol) before each merge within a piece and after the last."""
        symbols, states = list(piece) or [""], []
        while True:
            pair_priorities = [
                priorities.get(left + right, NEVER) for left, right in pairwise(symbols)
            ]
            states.append(
                (best := max(pair_priorities, default=NEVER), symbols[0], symbols[-1])
            )
            if best == NEVER:
                return states
            index = pair_priorities.index(best)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def score_pair(previous: str, piece: str) -> float:
        left_states = get_merge_states(previous)
        right_states = get_merge_states(piece)
        left_index = 0
        right_index = 0
        while True:
            (left_priority, _, last), (right_priority, first, _) = (
                left_states[left_index],
                right_states[right_index],
            )
            if (
                last
                and left_priority
                < priorities.get(last + first, NEVER)
                >= right_priority
            ):
                return NEVER
            if right_priority > left_priority:
                right_index += 1
            elif left_priority > NEVER:
                left_index += 1
            else:
                return 0.0 if first == piece else NEVER

    return lru_cache(PAIR_CACHE_SIZE)(score_pair)


def _find_common_ancestor(nodes: Iterable[list]) -> list:
    """Return the latest node shared by all paths ending at the given nodes."""
    frontier = {node[BOUNDARY]: node for node in nodes}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[BACK]
        frontier[parent[BOUNDARY]] = parent
    return frontier.popitem()[1]


def _backtrack_pieces(node: list, start_boundary: int) -> list[str]:
    """Return the pieces on the path from ``start_boundary`` to ``node``."""
    pieces = []
    while node[BOUNDARY] > start_boundary:
        _, piece, node = node
        pieces.append(piece)
    return pieces[::-1]


class StreamingViterbi:
    """Viterbi decoder over a vocabulary of pieces. Any single character is also a valid piece."""

    def __init__(self, pieces: Iterable[str], gain: ScoreFunction) -> None:
        self._gain, self._longest_piece = gain, 1
        # Maps each character to its children and the piece that ends there, if any.
        self._trie: dict[str, list] = {}
        for piece in pieces:
            entry = self._trie.setdefault(piece[0], [{}, piece[0]])
            for character in piece[1:]:
                entry = entry[0].setdefault(character, [{}, None])
            entry[1], self._longest_piece = piece, max(self._longest_piece, len(piece))
        self._window_after = lru_cache(PREFIX_CACHE_SIZE)(self._open)

    def _open(self, prefix: str) -> Window:
        """Return the window after consuming ``prefix``. Texts with the same prefix can share the result."""
        if not prefix:
            return [(self._trie, 0.0, [0, "", None])]
        return self._advance(self._window_after(prefix[:-1]), prefix[-1], len(prefix))

    def _advance(self, window: Window, character: str, boundary: int) -> Window:
        root = self._trie
        gain = self._gain
        next_window = []
        score = NEVER
        if character not in root:
            root[character] = [{}, character]
        for children, prev_score, prev_node in window:
            if character in children:
                next_children, piece = children[character]
                if next_children:
                    next_window.append((next_children, prev_score, prev_node))
                if (
                    piece
                    and prev_score > score
                    and (total := prev_score + gain(prev_node[PIECE], piece)) > score
                ):
                    score = total
                    best_node = [boundary, piece, prev_node]
        next_window.append((root, score, best_node))
        return next_window

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as soon as no later character can change them.

        The window size is bounded by the length of the longest piece, and every future path extends one of its
        entries. Once more than a window's length is uncommitted, their backpointers are traced to a common ancestor.
        Everything before that node is final, so it is emitted and released. If the paths do not converge, as can
        happen in a long run of one character, traceback is retried with exponential backoff.
        """
        stream = iter(characters)
        width = self._longest_piece
        window, committed, next_traceback = (
            self._window_after("".join(islice(stream, width))),
            0,
            width,
        )
        for boundary, character in enumerate(stream, width + 1):
            window = self._advance(window, character, boundary)
            if boundary > next_traceback:
                ancestor = _find_common_ancestor(node for _, _, node in window)
                yield from _backtrack_pieces(ancestor, committed)
                committed = ancestor[BOUNDARY]
                next_traceback = max(committed + width, 2 * boundary - committed)
                if committed > width:
                    ancestor[BACK] = None
        yield from _backtrack_pieces(window[-1][2], committed)
