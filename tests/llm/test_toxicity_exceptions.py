"""Exception phrases take back only what they cover. The insults and phrases are made up for the test."""
import math
import random

from citylink.llm import toxicity

LEXICON = toxicity.Lexicon({" zonk ": 3.0, " grum": 2.0}, [" the zonk ", " zonk bird ", " a grumble "])


def by_hand(text):
    """Every term in every word, unless a phrase covers it, by plain comparison."""
    words = toxicity.fold(text).split()
    line = [f" {w} " for w in words]
    total = 0.0
    for i, word in enumerate(line):
        weight = 3.0 * (word == " zonk ") + 2.0 * word.startswith(" grum")
        around = {" ".join(["", *words[max(0, i - 1):i + 1], ""]), " ".join(["", *words[i:i + 2], ""])}
        total += 0.0 if around & set(LEXICON.exceptions) else weight
    return total / math.sqrt(max(len(words), toxicity.MIN_WORDS))


def test_equals_plain_matching():
    rng, automaton = random.Random(3), LEXICON.automaton()
    parts = ["the", "zonk", "ZONK!", "bird", "a", "grumble", "grums", '"zonk"', "x", "—", "\n"]
    for _ in range(500):
        text = " ".join(rng.choices(parts, k=rng.randint(0, 30)))
        assert abs(toxicity.strength(automaton, toxicity.fold(text)) - by_hand(text)) < 1e-9


def test_overlapping_phrases_hide_no_other_insult():
    strength = lambda text: toxicity.strength(LEXICON.automaton(), toxicity.fold(text))
    assert strength("the zonk bird") == strength('the "zonk" bird') == 0
    assert strength("the zonk bird and you zonk") == strength("you zonk") > 0
