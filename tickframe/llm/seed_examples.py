"""Synthetic annotated texts for bootstrapping a tagger when no annotations are available.

Surnames and most filler words are random syllables, so the tagger learns word shapes, cue words and
the real context words that appear around names.
"""

import random
import re

from tickframe.llm.mentions import CUE_WORDS

# Uppercase template fields are PII, with the kind given by their initial; others are cues or filler.
_KIND_BY_CODE = {"N": "name", "A": "address", "H": "handle", "I": "id_number"}
# Context words that appear around person names and around other capitalised words.
_PHRASES = {
    "header": "from|to|cc|von|witness",
    "before": "written by|spoke with|talked to|told|thanked|married|asked|colleague|friend",
    "after": "said|says|wrote|replied|was admitted|was born|died|sagte|dijo|a dit",
    "other_header": "subject|date|title|note|source|location",
    "other_before": "in|from|to|at|on|the|of|with|by|de|and",
    "other_after": "was|is|has|a|and|in|was built",
    "common": "in|the|of|and|on|at|for|to|about|before|de|und|en",
    "crowd": "world|all|team|everyone|there",
}
_FIRST_MENTION_TEMPLATES = {
    "NAME": (
        "{words} {Title}. {NAME}",
        "{Title}. {NAME}",
        "{words} {Title} {NAME}",
        "{Greeting} {NAME},",
        "{Greeting} {Title}. {NAME},",
        "{Greeting},\n{NAME}\n",
        "{words} {naming} {word} {NAME}",
        "{words} {naming} {NAME}",
        "{Naming}: {NAME}",
        "{Role}: {NAME}",
        "{words} {role} {NAME}",
        "{Role} {NAME}",
        "{Role} {NAME} <{email}>",
    ),
    "NAME_IN_PROSE": (
        *["{Header}: {NAME}", "{words} {before} {NAME}", "{NAME} {after}"] * 2,
        "{words} {NAME} {after}",
        "{NAME_KNOWN}",
        "{words} {NAME_KNOWN}",
        "{NAME} <{own_email}>",
        "{NAME_AGAIN} {word} {word}. {words} {own_email}",
        "{words} {own_email} {word}, {word} {word} {word} {NAME_AGAIN}",
        "{words} {own_email}, {word} {word} {word} {NAME_AGAIN}",
    ),
    "HANDLE": (
        "{Account}: {HANDLE}",
        "{words} {account} {HANDLE}",
        "{words} @{HANDLE}",
    ),
    "ID": (
        "{Document}: {ID}",
        "{words} {document} {ID}",
        "{words} {Document} {word} {ID}",
        "{words} {document} {numbering} {ID}",
        "{Document} {numbering}: {ID}",
        "{words} {document} {numbering} {word} {ID}",
    ),
    "ADDRESS": ("{words} {ADDRESS}", "{Word}: {ADDRESS},"),
}
# Repeat mentions have no cue. These templates also repeat similar non-PII words as hard negatives.
_REPEAT_MENTION_TEMPLATES = (
    "{%s}",
    "{%s} {other_after}",
    "{Opener} {%s}",
    "{words} {%s}",
    "{words} {other_before} {%s}",
    "{words}, {%s}",
    "{words}, {usual} {%s}",
    "{words} {%s}'s",
    "{words} {%s} {cue}",
)
_HARD_NEGATIVE_SLOTS = {"NAME": "Topic", "HANDLE": "label", "ID": "serial"}
# Negative examples: similar-looking sentences that contain no PII.
_NEGATIVE_TEMPLATES = (
    "{words}",
    "{words}, {word}",
    "{words} {Word}",
    "{words} {Word} {Word}",
    "{words} {Shout} {Word} {Word}, {Word} {small}.{small}",
    "{Topic} {Topic} {Topic} {Topic} {Topic} {Topic}",
    *[
        " ".join([field] * 14)
        for field in ("{Word}", "{Refrain}", "{Shout}", "{small}")
    ],
    "{Letter} {word}",
    "{words} {Letter}. {Word}",
    "{Letter} {Letter} {Letter} {Letter} {Letter} {Letter}",
    "{word}, {word},\n{Word}",
    "{word},\n{Word}, {word}",
    "{Word}: {Word}",
    "{Shout}!! {Shout} {Shout},!! {Shout}",
    "{word} | {Word} | {word}",
    "{words} {small}",
    "{words} {small} {Word} {Word}",
    "{words} {small}-{small}-{small}",
    "{words} {long}",
    "{words} ({small}) {small}-{small} {long}",
    "{words} {code}",
    "{words}={code}",
    "{words} {email} {Word}",
    "{Word} {email}",
    "{words} {cue}",
    "{words} {cue}. {Word}",
    "{words} {cue}.\n{Topic}",
    "{Cue}",
    *["{Other_header}: {Topic}", "{Greeting} {Crowd}"] * 2,
    *["{words} {other_before} {Topic}", "{Topic} {other_after}"] * 3,
    "{Other_header}: {Word} {Word}",
    "{Pronoun} {after}",
    *[
        "{Usual} {usual} {usual}. {Usual}. {Usual} {usual}.\n{Usual} {usual}, {usual} {Usual}"
    ]
    * 4,
    "{Refrain} {word} {refrain}@example.org",
    *[
        f"{{{cue}}} {{word}}. {{Word}}"
        for cue in ("Cue", "Greeting", "Title", "Naming", "Role")
    ],
    "{Greeting}.\n{Word}",
    "{Numbering}. {Word}",
    "{words} {numbering} {Word}",
    "{words} {numbering} {code}",
    "{words} {street} {Word}",
)
# All templates share the same sentence endings to avoid label leakage.
_SENTENCE_ENDINGS = (
    ". ",
    ".\n",
    " {word}. ",
    " {word} {word}.\n",
    ", {word}. ",
    " {common} {word}. ",
    " {word} {Word}, {word}. ",
)


def generate_seed_examples(
    count: int = 1100, seed: int = 7
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate ``count`` short texts, each with its ``(kind, start, end)`` spans."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    category = rng.choice([*["NAME", "NAME_IN_PROSE"] * 3, "HANDLE", "ID", "ADDRESS"])
    entity_type = category.partition("_")[0]
    sentences = [
        *rng.choices(_NEGATIVE_TEMPLATES, k=5),
        rng.choice(_FIRST_MENTION_TEMPLATES[category]),
    ]
    generators = _fields(rng, is_known="KNOWN" in sentences[-1])
    for field in f"{entity_type}_AGAIN", _HARD_NEGATIVE_SLOTS.get(entity_type):
        if field in generators:
            sentences += [
                fmt % field
                for fmt in rng.choices(_REPEAT_MENTION_TEMPLATES, k=rng.randint(0, 4))
            ]
    rng.shuffle(sentences)
    template = "".join(
        sentence + rng.choice(_SENTENCE_ENDINGS) for sentence in sentences
    )

    text, spans = "", []
    for i, part in enumerate(re.split("[{}]", template)):
        value = generators[part]() if i % 2 else part
        if i % 2 and part.isupper():
            spans.append((_KIND_BY_CODE[part[0]], len(text), len(text) + len(value)))
        text += value
    return text.rstrip(rng.choice([" \n", ". \n"])), spans


def _fields(rng: random.Random, is_known: bool) -> dict:
    """Return a value generator for each template field; PII fields all refer to the same person."""

    def random_word() -> str:
        syllables = range(rng.randint(2, 3))
        return "".join(
            rng.choice("bdfgklmprtvz") + rng.choice("aeiou") for _ in syllables
        )

    def random_digits(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("123456789", k=rng.randint(min_length, max_length)))

    def random_cue(group: str) -> str:
        return rng.choice(CUE_WORDS[group].split())

    first, middle, last, topic, alt_topic = (
        random_word().capitalize() for _ in range(5)
    )
    known_first = random_cue("given_name").capitalize()
    first = known_first if is_known or rng.random() < 0.25 else first
    middle = rng.choice([middle, middle, f"{middle[0]}."])
    name = rng.choice(
        [last, f"{first} {last}", f"{first} {last}", f"{first} {middle} {last}"]
    )
    handle = random_word() + random_digits(1, 4)
    label = random_word() + random_digits(1, 4)
    serial = random_digits(7, 11)
    numbered_topic = f"{topic.lower()}.{random_digits(1, 3)}"
    vocabulary = [random_word() for _ in range(4)]
    hyphenated_id = f"{random_digits(3, 3)}-{random_digits(2, 2)}-{random_digits(4, 4)}"
    id_number = rng.choice(
        [random_digits(7, 11), first[0] + random_digits(7, 8), hyphenated_id]
    )
    base_generators = {
        "word": random_word,
        "cue": lambda: random_cue(rng.choice(list(CUE_WORDS))),
    }
    base_generators |= {
        group: lambda group=group: random_cue(group) for group in CUE_WORDS
    }
    base_generators |= {
        key: lambda key=key: rng.choice(_PHRASES[key].split("|")) for key in _PHRASES
    }
    fillers = [lambda: rng.choice(vocabulary)] * 4
    fillers += [
        base_generators[key]
        for key in ("common", "other_before", "other_after", "pronoun", "opener")
    ]
    base_generators["usual"] = lambda: rng.choice(fillers)()
    generators = {
        key.capitalize(): lambda key=key: base_generators[key]().capitalize()
        for key in base_generators
    }
    addresses = [
        f"{random_digits(1, 4)} {first} {generators['Street']()}",
        f"{random_digits(1, 4)} {first} {last} {generators['Street']()}",
        f"{random_digits(1, 3)} {random_cue('street_first')} {first}",
        f"{generators['Street_first']()} {first} {random_digits(1, 3)}",
        f"{first} {generators['Street']()} {random_digits(1, 3)}",
    ]
    if id_number != hyphenated_id:
        generators["ID_AGAIN"] = lambda: id_number
    return (
        generators
        | base_generators
        | {
            "words": lambda: " ".join(
                random_word() for _ in range(rng.randint(1, 3))
            ).capitalize(),
            "Topic": lambda: rng.choice(
                [topic, topic, f"{alt_topic} {topic}", alt_topic, topic.upper()]
            ),
            "Refrain": lambda: topic,
            "Letter": lambda: random_word()[0].upper(),
            "label": lambda: label,
            "serial": lambda: serial,
            "Shout": lambda: random_word().upper(),
            "small": lambda: random_digits(1, 4),
            "long": lambda: random_digits(6, 16),
            "code": lambda: random_digits(1, 2) + random_word() + random_digits(1, 3),
            "email": lambda: f"{rng.choice([random_word(), numbered_topic])}@example.org",
            "own_email": lambda: f"{first}.{last}@example.org".lower(),
            "refrain": topic.lower,
            "NAME": lambda: name,
            "NAME_KNOWN": lambda: f"{known_first} {last}",
            "NAME_AGAIN": lambda: rng.choice(
                [last, last, name.split()[0], last.upper()]
            ),
            "HANDLE": lambda: handle,
            "HANDLE_AGAIN": lambda: handle,
            "ID": lambda: id_number,
            "ADDRESS": lambda: rng.choice(addresses),
        }
    )
