"""Generate synthetic PII examples to bootstrap a tagger when no labelled data is available."""

import random
import re
import string

# Templates by entity type. Angle brackets delimit the entity. Placeholders: # is a digit, % a hex
# digit, ^ an uppercase letter, ! a valid Luhn check digit, ? an invalid one, {n} a number up to
# 255, {w} a word and {W} a capitalized word.
PII_TEMPLATES = {
    "email": (
        "<{w}.{w}@{w}.com>",
        "<{w}##@{w}.{w}.org>",
        "<{w} [at] {w} [dot] com>",
        "<{w}.{w} (at) {w} (dot) org>",
        "<{w}[at]{w}.net>",
        "<{w}.{w}(at){w}.com>",
    ),
    "ip": ("<{n}.{n}.{n}.{n}>",),
    "card": (
        "<4##############!>",
        "<5### #### #### ###!>",
        "<4###-####-####-###!>",
        "<37## ###### ####!>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ### ### ####>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0## #### ####>",
        "<0# ## ## ## ##>",
        "phone: <##########>",
        "call <###-####>",
    ),
    "national_id": ("<###-##-####>", "SSN <###-##-####>", "SSN: <#########>"),
    "iban": ("<^^## #### #### #### #### ##>", "<^^####################>"),
    "person": (
        "Mr. <{W}>",
        "Mr. <{W} {W}>",
        "Mrs. <{W} {W}>",
        "Ms. <{W} {W}>",
        "Dr. <{W}>",
        "Dr. <{W} {W}>",
        "Prof. <{W} {W}>",
        "Dear <{W} {W}>",
        "my name is <{W} {W}>",
        "Name: <{W} {W}>",
    ),
    "address": (
        "<{n} {W} Street>",
        "<#### {W} {W} Street>",
        "<{n} {W} Avenue>",
        "<{n} {W} Road>",
        "<{n} {W} Lane>",
    ),
}
# Templates for text that resembles PII but should not be tagged.
HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "1#/0#/19##",
    "1#:##:##",
    "version #.#",
    "v#.##.#",
    "$#,###.##",
    "{n} {w}",
    "{n} {W} {W}",
    "pages ###-###",
    "19##-20##",
    "{n} {n} {n} {n} {n}",
    "order ##########",
    "#########",
    "ISBN 978-#-###-#####-#",
    "4##############?",
    "5### #### #### ###?",
    "4###-####-####-###?",
    "%%%%%%%%%%%%%%%%",
    "{W} {W}",
    "{w}. {W} {W}",
    "{W}. {W} {W}",
    "{w}: {W} {W}",
    "{w} is {W} {W}",
    "the {W} {W} {W}",
    "(c) 20## {W} {W}",
    "{w} ({w}) {w} ({n})",
    "@{w}",
)


def _random_word(rng: random.Random) -> str:
    syllables = (rng.choice("bdfghklmnprstvz") + rng.choice("aeiou") for _ in range(3))
    return "".join(syllables)[: rng.randint(3, 6)]


def _luhn_check_digit(text: str) -> int:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return -sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "{n}": lambda: str(rng.randrange(rng.choice((10, 100, 256)))),
        "{w}": lambda: _random_word(rng),
        "{W}": lambda: _random_word(rng).title(),
    }
    text = re.sub(r"[#%^]|\{.\}", lambda match: generators[match[0]](), template)
    check_digit = _luhn_check_digit(text)
    return text.replace("!", str(check_digit)).replace(
        "?", str((check_digit + rng.randint(1, 9)) % 10)
    )


def invent_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a short text and its PII spans. About 40% of examples are hard negatives."""
    rng = random.Random(seed)
    positive_templates = [
        (kind, template)
        for kind, templates in PII_TEMPLATES.items()
        for template in templates
    ]
    kind, template = rng.choice(
        positive_templates + [(None, template) for template in HARD_NEGATIVE_TEMPLATES]
    )
    prefix = rng.choice(
        ("", "{w} {w} ", "{W} {w} ", "{w}, ", "{w}. ", "{w}: ", "{w} (")
    )
    suffix = rng.choice(("", " {w} {w}", " {w}.", ", {w}", ". {W}", ".", ") {w}"))
    text = _fill_template(prefix + template + suffix, rng)
    spans = [(kind, text.index("<"), text.index(">") - 1)] if kind else []
    return text.replace("<", "").replace(">", ""), spans
