"""Generate synthetic training data for the PII model when no labelled corpus is available.

All values are randomly generated. Each line mixes entities and hard negatives (prices, dates,
versions, checksums) with pseudowords, so the model learns shapes and context cues, not a language.
"""

import random
import re
import string
from collections.abc import Iterator

from mailtrail.llm.pii_candidates import GIVEN_NAMES

# Template syntax: # is a digit, ^ an uppercase letter, & either of those, ~ a hex digit and * any
# letter or digit, each with an optional repeat count in braces. <word> and <Word> are pseudowords;
# other named placeholders are looked up in _PLACEHOLDER_VALUES.
# Each entity kind maps to (value templates, context templates).
_ENTITY_TEMPLATES = {
    "mailbox": (
        [
            "<word>@<word>.<domain>",
            "<word>.<word>@<word>.<domain>",
            "<word>.##@<word>#.<word>.<domain>",
            "<word>_<word>#@<word>-<word>.<domain>",
            "<word> [at] <word> [dot] <domain>",
            "<word>.<word> (at) <word>.<domain>",
            "<word> at <word> dot <domain>",
            "<word> dot <word> at <word> dot <domain>",
        ],
        ["%s", "%s", "%s", "write to %s", "Email: %s", "<%s>"],
    ),
    "netaddress": (
        ["<byte>.<byte>.<byte>.<byte>"] * 3
        + [
            "2~{3}:~{4}:~{3}:~{4}:~{4}:~{2}:~{4}:~{4}",
            "2~{3}:~{3}::~{4}",
            "#~:~~:~~:~~:~~:~~",
        ],
        ["%s", "%s", "%s", "from %s", "IP %s"],
    ),
    "account": (
        ["#{16}"] * 3
        + ["3#{14}", "#{4} #{4} #{4} #{4}", "#{4}-#{4}-#{4}-#{4}", "3#{3} #{6} #{5}"]
        + ["^^#{20}", "^^## #{4} #{4} #{4} #{4} ##"],
        ["%s", "%s", "%s", "card %s", "account: %s"],
    ),
    "telephone": (
        [
            "+# (###) ###-#{4}",
            "+# (###) ###-#{4}",
            "+## ## #{4} #{4}",
            "+#{11}",
            "+#-###-###-#{4}",
        ]
        + [
            "(###) ###-#{4}",
            "###-###-#{4}",
            "###.###.#{4}",
            "0## #{4} #{4}",
            "0# ## ## ## ##",
        ],
        ["%s", "%s", "%s", "call %s", "Tel: %s", "phone %s"],
    ),
    "identifier": (
        ["###-##-#{4}", "^^ ## ## ## ^"],
        ["%s", "SSN %s", "insurance number %s"],
    ),
    "secret": (
        [
            "#~{31}",
            "~{40}",
            "~{40}",
            "~{64}",
            "#*{23}",
            "*{32}",
            "<word>_#*{30}",
            "<Word>##",
        ],
        [
            'token = "%s"',
            "token: %s",
            "api_key=%s",
            "password: %s",
            "secret = '%s'",
            "Bearer %s",
        ],
    ),
    "key": (
        ["AKIA&{16}", "AKIA&{16}", "AKIA^{16}", "ASIA&{16}"]
        + ["AIza*{35}", "ghp_*{36}", "sk_live_*{24}"],
        ["%s", "%s", "%s", "key %s"],
    ),
    "person": (
        ["^<word> <Word>", "^<word> <Word>", "^<word>", "^<word> ^. <Word>"],
        ["<title> %s", "<title> %s", "Dear %s,", "my name is %s", "Name: %s"],
    ),
    "address": (
        ["## <Word> <street>", "### <Word> <Word> <street>", "#{4} <Word> <street>"],
        ["%s", "at %s", "lives at %s", "Address: %s"],
    ),
    "birthdate": (
        ["19##-0#-1#", "1#/0#/19##", "1# <month> 19##", "<month> 2#, 19##"],
        ["born %s", "born on %s", "DOB: %s", "date of birth %s"],
    ),
}
_NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "#{4}",
        "#{5}",
        "#{6}",
        "#{7}",
        "#,###,###",
        "##.#%",
        "$##.##",
        "#.#{6}",
    ),
    *(
        "in 19##",
        "(20##)",
        "19##-20##",
        "20##-0#-1#",
        "on 1#/0#/19##",
        "1#:##",
        "1#:##:##",
    ),
    *(
        "1# <month> 20##",
        "on <month> 2#, 19##",
        "pages ##-###",
        "[##]",
        "#, ##, ##",
        "## ### ##",
    ),
    *("version #", "Version #.#", "v#.##.#", "<Word> #.#", "^^ ^^-^^ #.#", "^{3}-####"),
    *("<Word> ##", "<Word> <Word>", "the <Word> <Word>", "<Word> <Word> <Word>"),
    *(
        "## <word>",
        "### <Word>",
        "## <Word> <Word>",
        "<word>#",
        "# + ## = ##",
        "@<word>",
        "##th",
    ),
    *(
        "commit ~{40}",
        "checksum ~{32}",
        "sha256: ~{64}",
        "order #{8}",
        "ISBN 978-#-###-#{5}-#",
    ),
    *(
        "https://<word>.<domain>/<word>/###",
        "Dear Customer,",
        "Dear Sir",
        "token: <word> <word>",
    ),
]
_PLACEHOLDER_VALUES = {
    "byte": [str(number) for number in range(256)],
    "domain": "com org net edu de fr es co.uk".split(),
    "given": sorted(GIVEN_NAMES),
    "month": """January February March April May June July August September October November
        December""".split(),
    "street": "Street St Road Rd Avenue Ave Lane Drive Boulevard Way".split(),
    "title": "Mr Mr. Mrs Mrs. Ms Ms. Mx Dr Dr. Prof. Herr Frau Mme Sr. Sra.".split(),
}
_STOP_WORDS = (
    "the of and to in is on at for with from der die und de la le en que".split()
)
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|([#^&~*])(?:\{(\d+)\})?")

Span = tuple[str, int, int]


def generate_synthetic_lines(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `(text, spans)` pairs. Some lines are uppercased or have symbol noise to mimic spam."""
    rng = random.Random(seed)
    for _ in range(count):
        style_draw = rng.random()
        noise = rng.choice("!#$%&*?") * rng.randint(2, 3) if style_draw < 0.15 else ""
        text, spans = "", []
        for prefix, kind, value, suffix in _generate_phrases(rng):
            if kind:
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + suffix
                + rng.choice(["", "", "", "", ",", "."])
                + noise
                + " "
            )
        use_uppercase = style_draw < 0.07 and not any(
            kind in ("person", "address") for kind, _, _ in spans
        )
        yield (text.upper() if use_uppercase else text).rstrip(), spans


def _generate_phrases(rng: random.Random) -> Iterator[tuple[str, str | None, str, str]]:
    """Yield one or two entities or hard negatives amid filler, as (prefix, kind, value, suffix)."""
    yield from _generate_filler(rng)
    for _ in range(rng.choice([1, 1, 2])):
        if rng.random() < 0.4:
            yield "", None, _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng), ""
        elif rng.random() < 0.08:
            yield "", "person", _fill_template("<given> <Word>", rng), ""
        else:
            kind, (value_templates, context_templates) = rng.choice(
                list(_ENTITY_TEMPLATES.items())
            )
            prefix, suffix = _fill_template(rng.choice(context_templates), rng).split(
                "%s"
            )
            yield prefix, kind, _fill_template(rng.choice(value_templates), rng), suffix
        yield from _generate_filler(rng)


def _generate_filler(rng: random.Random) -> Iterator[tuple[str, None, str, str]]:
    for _ in range(rng.randint(0, 3)):
        word = (
            rng.choice(_STOP_WORDS) if rng.random() < 0.4 else _generate_pseudoword(rng)
        )
        yield "", None, word.title() if rng.random() < 0.15 else word, ""


def _generate_pseudoword(rng: random.Random) -> str:
    syllables = range(rng.randint(1, 4))
    consonants = "bcdghlmnprstv"
    vowels = "aeiou" * 6 + "éäó"
    return "".join(rng.choice(consonants) + rng.choice(vowels) for _ in syllables)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, symbol, count = match.groups()
        if symbol:
            return "".join(rng.choices(_ALPHABETS[symbol], k=int(count or 1)))
        if name in _PLACEHOLDER_VALUES:
            return rng.choice(_PLACEHOLDER_VALUES[name])
        return (
            _generate_pseudoword(rng).title()
            if name == "Word"
            else _generate_pseudoword(rng)
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
