"""Extract assignments from code and configuration, and score literals as secrets based on the names they flow into.

Documents mix prose with snippets in many languages, so the lexer restarts at every ``name =``, ``name:``,
``#define name`` or ``<name>``. This makes it robust to unmatched quotes in prose.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TARGET_PATTERN = re.compile(
    r"""(?<![\w.$-]) ([\w.$-]+) ["']? \]? [ \t]*
          (?: :[ \t]*&?(?i:str|string|bytes|final|optional)(?:\[\w+\])?[ \t]*=(?!=) | := | => | =(?!=) | :(?![:/]) )
      | \#define [ \t]+ (\w+)
      | <([\w.-]+)>""",
    re.VERBOSE,
)
TERM_PATTERN = re.compile(
    r"""[ \t]* (?: \(\s* | \r?\n[ \t]*(?=["'][^"'\n]*["'](?![ \t]*:)) )?
        (?: [rbfuRBFU]{0,2} (?P<fence>\"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
          | [rbfuRBFU@]{0,2} (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*) (?P=quote)
          | \$\{ (?P<reference>[\w.]+) \}
          # A word that begins an assignment of its own, as in "login: password=x", is no value.
          | (?! (?<=[\s(]) [\w.$-]+ (?:[ \t]+= | =[^=\s] | :\s) )
            (?P<bare>(?:(?![?&]\w+=)[^\s"'`,;()<>\[\]{}])+) (?P<call>[(\[])? )""",
    re.VERBOSE,
)
CONCAT_PATTERN = re.compile(
    r"""[ \t]*(?:\+|\.\.?(?=[ \t]+["'$])|\|\|)\s*|[ \t]+(?=["'])|(?=\$\{)"""
)
INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Confidence that a variable holds a secret, matched on its name as space-separated lowercase words. First match wins.
NAME_WEIGHTS = (
    (
        re.compile(
            r"\b(public|pub)\b|\b(count|dir|field|file|id|label|length|name|path|prompt|size|type|url)$"
        ),
        0.0,
    ),
    (
        re.compile(
            r"(password|passwd|passphrase|secret)s?\b|(access|api|encryption|private|signing) ?key\b"
        ),
        1.0,
    ),
    (re.compile(r"token\b|\b(authorization|credentials?|pass|pwd)\b"), 0.9),
    (re.compile(r"\b(auth|key|salt)$"), 0.6),
)
PLACEHOLDER_PATTERN = re.compile(
    r"\[.*\]|<.*>|\$?\{.*\}|\$[A-Z_]+|%s|\*+|x+|(your|example|dummy)[ _-].*|change_?me",
    re.I,
)
CHARACTER_CLASSES = (
    re.compile(r"[^\W\d_]"),
    re.compile(r"\d"),
    re.compile(r"[^\w\s.-]"),
)
LIKELY_SECRET_LENGTH = 10


@dataclass(eq=False)
class Assignment:
    """A target name, the spans of its assigned literals, and the earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    length: int = 0
    classes: set[re.Pattern] = field(default_factory=set)
    quoted: bool = False

    def add_literal(self, text: str, start: int, end: int, quoted: bool) -> None:
        if end > start and not PLACEHOLDER_PATTERN.fullmatch(text, start, end):
            self.literals.append((start, end))
            self._fold(
                end - start,
                {
                    regex
                    for regex in CHARACTER_CLASSES
                    if regex.search(text, start, end)
                },
                quoted,
            )

    def add_source(self, source: "Assignment") -> None:
        self.sources.append(source)
        self._fold(source.length, source.classes, source.quoted)

    def _fold(self, length: int, classes: set[re.Pattern], quoted: bool) -> None:
        """Accumulate only the scoring features, since the full value could double in size with every line."""
        self.length = min(self.length + length, LIKELY_SECRET_LENGTH)
        self.classes |= classes
        self.quoted |= quoted

    def score(self) -> float:
        """Return a score in [0, 1]: the name's weight times how closely the value resembles a credential."""
        normalised_name = " ".join(NAME_WORD_PATTERN.findall(self.name)).lower()
        weight = next(
            (
                weight
                for pattern, weight in NAME_WEIGHTS
                if pattern.search(normalised_name)
            ),
            0.0,
        )
        value_score = (
            2 * self.length / LIKELY_SECRET_LENGTH
            + max(len(self.classes) - 1, 0)
            + self.quoted
        )
        return weight * min(value_score / 4, 1.0)


def _parse_assignments(
    text: str, pos: int, end: int, symbol_table: dict[str, Assignment]
) -> Iterator[Assignment]:
    """Yield the assignments in ``text[pos:end]`` in dependency order, including those nested in string literals."""
    while target := TARGET_PATTERN.search(text, pos, end):
        assignment = Assignment(target[target.lastindex].lstrip("$-"))
        pos = target.end()
        term = TERM_PATTERN.match(text, pos, end)
        while term:
            if term["call"]:
                # In a chain such as "a=b=c=(", only the last name can still be assigned a value, so resume there.
                chain = term["bare"].rstrip(":=")
                pos = term.start("bare") + max(chain.rfind(":"), chain.rfind("=")) + 1
                break
            pos = term.end()
            name = term["reference"] or (term["bare"] or "").lstrip("$*")
            if name in symbol_table:
                assignment.add_source(symbol_table[name])
            elif term["bare"]:
                assignment.add_literal(text, *term.span("bare"), quoted=False)
            elif not term["reference"]:
                content_span = term.span("quoted" if term["quote"] else "block")
                assignment.add_literal(text, *content_span, quoted=True)
                for braced, unbraced in INTERPOLATION_PATTERN.findall(
                    text, *content_span
                ):
                    if (braced or unbraced) in symbol_table:
                        assignment.add_source(symbol_table[braced or unbraced])
                yield from _parse_assignments(text, *content_span, {})
            concat_match = CONCAT_PATTERN.match(text, pos, end)
            term = concat_match and TERM_PATTERN.match(text, concat_match.end(), end)
        if assignment.name:
            symbol_table[assignment.name] = assignment
        yield assignment


def score_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, score)`` per assigned literal, using the maximum score of the assignments it flows into."""
    if not any(marker in text for marker in ("=", ":", "</", "#define")):
        return
    propagated_scores: dict[Assignment, float] = {}
    for assignment in reversed(list(_parse_assignments(text, 0, len(text), {}))):
        score = max(assignment.score(), propagated_scores.get(assignment, 0.0))
        for source in assignment.sources:
            propagated_scores[source] = max(score, propagated_scores.get(source, 0.0))
        for start, end in assignment.literals:
            yield start, end, score
