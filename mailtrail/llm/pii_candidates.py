"""Generate candidate PII spans and extract their span-level features.

A candidate is within one line, has at most `MAX_SEGMENT_TOKENS` tokens and contains a trigger. Text
far from any trigger has no candidates and only one segmentation, so its only cost is the trigger
search. A model can extend the fixed triggers with word shapes learned from its training labels.
"""

import re
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

from mailtrail.llm.semi_crf import MAX_SEGMENT_TOKENS

# Gazetteer of common given names. Used as a model feature, not to filter candidates.
GIVEN_NAMES = frozenset(
    """Ada Ahmed Aisha Alice Álvaro Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen
    Charles Claire Daniel David Elena Elizabeth Élodie Émile Emily Emma Fatima François Hans Isabel
    Ivan James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karl Klaus Laura Linda
    Lucía Luis Manuel Maria María Marie Mary Michael Miguel Mohammed Monika Nicolas Olga Omar Özlem
    Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula Wei William Wolfgang Yuki""".split()
)
_UPPERCASE_CHARS = "".join(filter(str.istitle, map(chr, range(2**16))))
_LOWERCASE_CHARS = "".join(filter(str.islower, map(chr, range(2**16))))

# Each match ends inside the entity: at a digit, an "at" sign, a known key prefix or the first letter
# after a cue word; in the second of two capitalised words; or after a spelled-out "dot". Matches of
# the three patterns can overlap. The patterns behave the same in Python and in Arrow, which uses
# them to prefilter batches.
_FIXED_TRIGGER_PATTERNS = (
    r"[0-9@]+|[\[(](?:at|AT)[\])]|\b(?:AKIA|ASIA|AIza|gh[pos]_|sk_live_)[A-Za-z]{8}"
    rf"|\b(?:(?:Mrs?|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sra?)\.?|Dear|[Nn]ame(?: is|:)) [{_UPPERCASE_CHARS}]"
    r"""|\b(?i:password|passwd|secret|token|api_key) ?[:=] ?["']?[A-Za-z]""",
    f"[{_UPPERCASE_CHARS}][{_LOWERCASE_CHARS}]+ (?:[{_UPPERCASE_CHARS}][.] )?[{_UPPERCASE_CHARS}][{_LOWERCASE_CHARS}]",
    r" (?:at|AT) \S+ (?:dot|DOT) \w",
)
TRIGGER_PATTERN = "|".join(_FIXED_TRIGGER_PATTERNS)

_TRIGGER_RE = re.compile(TRIGGER_PATTERN, re.ASCII)
_FIXED_TRIGGER_RES = [
    re.compile(pattern, re.ASCII) for pattern in _FIXED_TRIGGER_PATTERNS
]
_NON_WHITESPACE_RE = re.compile(r"\S")
_OBFUSCATED_SEPARATOR_RE = re.compile(r"[\[(](?:at|dot)[\])]", re.IGNORECASE)
_TOKEN_RE = re.compile(
    rf"[0-9a-f]{{1,4}}(?::{{1,2}}[0-9a-f]{{1,4}}){{2,7}}\b|\w++(?:[-.@/+%]\w++)*+"
    rf"|{_OBFUSCATED_SEPARATOR_RE.pattern}|(\S)\1*+",
    re.IGNORECASE,
)
_CHAR_RUN_RE = re.compile(r"(.)\1*+")
_REPEATED_CHAR_RE = re.compile(r"(.)\1+")
_CONTEXT_TOKENS = 4


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


class _TextShape:
    """A text, its character-class `pattern`, and its `shape` (the pattern with runs collapsed)."""

    def __init__(self, text: str):
        self.text = text
        self.pattern = text.translate(_CHARACTER_CLASSES)
        self._run_starts = [run.start() for run in _CHAR_RUN_RE.finditer(self.pattern)]
        self.shape = "".join([self.pattern[i] for i in self._run_starts])

    def runs(self, char_slice: slice) -> slice:
        """Map a slice of the text to the corresponding slice of `shape`."""
        first_run = bisect_right(self._run_starts, char_slice.start) - 1
        return slice(first_run, bisect_left(self._run_starts, char_slice.stop))


@dataclass(slots=True)
class _BoundaryToken:
    """A token that can start or end a candidate, with its precomputed boundary features.

    `characters` and `runs` are slices into the window's `_TextShape`. `plain_words` holds the
    window's cumulative count of lowercase words, excluding and including this token.
    """

    at: int
    word: str
    characters: slice
    runs: slice
    plain_words: tuple[int, int]
    as_head: tuple[str, ...]
    as_tail: tuple[str, ...]


@dataclass
class CandidateWindow:
    """The token range `[first, end)` of a line, where every token is within range of a trigger."""

    text: str
    spans: list[tuple[int, int]]
    triggers: set[int]
    first: int
    end: int

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Convert a window-relative token range to character offsets in the text."""
        return self.spans[self.first + start][0], self.spans[self.first + end - 1][1]

    def lattice(self) -> Iterator[dict[int, list[str]]]:
        """Yield, for each token, the features of the candidates ending there, keyed by length.

        Candidates overlap, so boundary features are computed once per token and reused.
        """
        start, end = self.characters(0, self.end - self.first)
        text_shape = _TextShape(self.text[start:end])
        heads, last_trigger_idx = deque(maxlen=MAX_SEGMENT_TOKENS), -1
        for idx, boundary in enumerate(self._edges(text_shape, start), self.first):
            last_trigger_idx = idx if idx in self.triggers else last_trigger_idx
            heads.append(boundary)
            can_end = boundary and boundary.word not in ("+", "(")
            valid_heads = (
                [head for head in heads if head and head.at <= last_trigger_idx]
                if can_end
                else ()
            )
            yield {
                idx + 1 - head.at: _span_features(text_shape, head, boundary)
                for head in valid_heads
            }

    def _word(self, at: int) -> str:
        return self.text[slice(*self.spans[at])] if 0 <= at < len(self.spans) else ""

    def _edges(
        self, text_shape: _TextShape, offset: int
    ) -> Iterator[_BoundaryToken | None]:
        """Yield a `_BoundaryToken` for each token, or None if it cannot start or end a candidate."""
        words = map(self._word, range(self.first - _CONTEXT_TOKENS, self.end + 3))
        before = deque(islice(words, _CONTEXT_TOKENS), _CONTEXT_TOKENS)
        word, after, second_after = islice(words, 3)
        lowercase_counts = 0, 0
        for idx, third_after in enumerate(words, self.first):
            lowercase_counts = lowercase_counts[1], lowercase_counts[
                1
            ] + _is_lowercase_word(word)
            if idx in self.triggers or _can_be_entity_boundary(
                before[-1], word, after, third_after
            ):
                char_slice = slice(
                    self.spans[idx][0] - offset, self.spans[idx][1] - offset
                )
                head_features = _head_features(before, word)
                tail_features = _tail_features(word, after)
                yield _BoundaryToken(
                    idx,
                    word,
                    char_slice,
                    text_shape.runs(char_slice),
                    lowercase_counts,
                    head_features,
                    tail_features,
                )
            else:
                yield None
            before.append(word)
            word = after
            after = second_after
            second_after = third_after


def find_candidate_windows(
    text: str, shapes: Collection[str] = ()
) -> Iterator[CandidateWindow]:
    """Yield the token windows that contain candidates. Each can be decoded independently."""
    line_end = 0
    while trigger := (_NON_WHITESPACE_RE if shapes else _TRIGGER_RE).search(
        text, line_end
    ):
        line_start, line_end = text.rfind("\n", 0, trigger.start()) + 1, text.find(
            "\n", trigger.end()
        )
        line_end = len(text) if line_end < 0 else line_end
        token_spans = [
            token.span() for token in _TOKEN_RE.finditer(text, line_start, line_end)
        ]
        token_starts = [start for start, _ in token_spans]
        matches = (
            match
            for regex in _FIXED_TRIGGER_RES
            for match in regex.finditer(text, trigger.start(), line_end)
        )
        trigger_indices = {
            bisect_right(token_starts, match.end() - 1) - 1 for match in matches
        }
        if shapes:
            words = (text[start:end] for start, end in token_spans)
            trigger_indices |= {
                idx for idx, word in enumerate(words) if _word_shape(word) in shapes
            }
        intervals = []
        for idx in sorted(trigger_indices):
            if not intervals or idx + 1 - MAX_SEGMENT_TOKENS > intervals[-1][1]:
                intervals.append([max(idx + 1 - MAX_SEGMENT_TOKENS, 0), None])
            intervals[-1][1] = min(idx + MAX_SEGMENT_TOKENS, len(token_spans))
        yield from (
            CandidateWindow(text, token_spans, trigger_indices, *interval)
            for interval in intervals
        )


def find_missing_trigger_shapes(
    text: str, labelled_spans: Iterable[tuple[int, int]]
) -> Iterator[str]:
    """Yield the word shapes to add as triggers so that the labelled spans become candidates."""
    candidate_spans = {
        window.characters(end - length, end)
        for window in find_candidate_windows(text)
        for end, candidates in enumerate(window.lattice(), start=1)
        for length in candidates
    }
    for start, end in set(labelled_spans) - candidate_spans:
        words = [token[0] for token in _TOKEN_RE.finditer(text, start, end)]
        yield from map(_word_shape, words[:1] + words[-1:])


def _is_lowercase_word(word: str) -> bool:
    return word.isalpha() and word.islower()


def _can_be_entity_boundary(
    before: str, word: str, after: str, third_after: str
) -> bool:
    """Return whether a token can start or end an entity.

    Punctuation other than "+" and "(" cannot, nor can lowercase words outside obfuscated addresses.
    """
    if not word[0].isalnum():
        return word in ("+", "(")
    if (
        not _is_lowercase_word(word)
        or _OBFUSCATED_SEPARATOR_RE.match(before)
        or _OBFUSCATED_SEPARATOR_RE.match(after)
    ):
        return True
    return "dot" in (before, after) or (after, third_after) == ("at", "dot")


def _span_features(
    text_shape: _TextShape, first: _BoundaryToken, last: _BoundaryToken
) -> list[str]:
    start = first.characters.start
    end = last.characters.stop
    pattern = text_shape.pattern[start:end]
    shape = text_shape.shape[first.runs.start : last.runs.stop]
    num_digits = pattern.count("9")
    stat_features, given_name_feature = _measure_features(
        frozenset(shape),
        min(num_digits, 24),
        min(len(pattern) // 4, 12),
        last.at - first.at,
        13 <= num_digits <= 19
        and passes_luhn("".join(filter(str.isdecimal, text_shape.text[start:end]))),
        min(pattern.count("@"), 2),
        max(last.plain_words[0] - first.plain_words[1], 0),
        first.word in GIVEN_NAMES,
    )
    prefix, head, cue, earlier_cue, before, left_edge = first.as_head
    tail, after, right_edge = last.as_tail
    return [
        "bias",
        f"pattern {pattern[:40]}",
        f"shape {shape[:30]}",
        *stat_features,
        prefix,
        head,
        tail,
        given_name_feature,
        cue,
        earlier_cue,
        before,
        after,
        left_edge,
        right_edge,
    ]


def _head_features(before: Sequence[str], head: str) -> tuple[str, ...]:
    cues = [word.lower() for word in reversed(before) if word[:1].isalpha()] + ["", ""]
    return (
        f"prefix {head[:3] if len(head) >= 16 else ''}",
        f"head {_sketch(head)}",
        f"cue {cues[0]}",
        f"earlier cue {cues[1]}",
        f"before {_sketch(before[-1])}",
        f"left edge {_word_shape(before[-1])} {_word_shape(head)}",
    )


def _tail_features(tail: str, after: str) -> tuple[str, ...]:
    right_edge = f"right edge {_word_shape(tail)} {_word_shape(after)}"
    return f"tail {_sketch(tail)}", f"after {_sketch(after)}", right_edge


@lru_cache(maxsize=512)
def _measure_features(
    character_classes: frozenset[str],
    digits: int,
    length: int,
    further_tokens: int,
    checks_out: bool,
    at_signs: int,
    plain_words: int,
    has_given_name: bool,
) -> tuple[tuple[str, ...], str]:
    """Build features from span statistics. Cached because many spans share these coarse values."""
    classes = "".join(sorted(character_classes))
    stat_features = (
        f"classes {classes}",
        f"digits {digits} {classes}",
        f"length {length} {classes}",
        f"size {length} {further_tokens}",
        f"checks {checks_out} {at_signs}",
        f"plain words {plain_words}",
    )
    return stat_features, f"given name {has_given_name} {classes} {further_tokens}"


class _CharacterClasses(dict):
    """A `str.translate` table that maps digits to 9 and letters to A or a, leaving the rest as is."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        letter_class = "A" if character.isupper() else "a"
        self[code_point] = (
            "9"
            if character.isdecimal()
            else letter_class if character.isalpha() else character
        )
        return self[code_point]


_CHARACTER_CLASSES = _CharacterClasses()


def _first(run: re.Match) -> str:
    return run[1]


def _word_shape(word: str) -> str:
    return _compact_shape(word[:48])


@lru_cache(maxsize=4096)
def _compact_shape(word: str) -> str:
    shape = _REPEATED_CHAR_RE.sub(_first, word.translate(_CHARACTER_CLASSES))
    return shape if len(shape) <= 7 else "mixed " + "".join(sorted(set(shape)))


def _sketch(word: str) -> str:
    return word.lower() if word.isalpha() else _word_shape(word)
