"""Unvectorized reference for the two Kneser-Ney models, using dictionaries keyed by word bytes."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from morrow.llm.kneser_ney import (
    LOG_ODDS_DEVIATIONS,
    DISCOUNT,
    SATURATION,
    STEM_BYTES,
    STRENGTH,
    SYMBOLS,
    UNIT,
)


def extract_bigrams(text: str) -> list[tuple[bytes | None, bytes]]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    return list(zip([None, *words], words))


class ReferenceKneserNey:
    def __init__(self, examples: list[tuple[str, int]]):
        self.counts = defaultdict(Counter)
        self.evidence = defaultdict(lambda: [0.0, 0.0])
        for text, label in examples:
            term_counts = Counter()
            for prev_word, word in extract_bigrams(text):
                self.counts[prev_word][word] += 1
                term_counts.update(
                    [(prev_word, word), ("word", word), ("stem", word[:STEM_BYTES])]
                )
            for term, count in term_counts.items():
                weight = SATURATION * count / (count + SATURATION - 1)
                self.evidence[term][label] += round(weight / UNIT) * UNIT

        bigrams = [
            (prev_word, word)
            for prev_word, next_words in self.counts.items()
            for word in next_words
        ]
        continuation_counts = self.counts["word"] = Counter(word for _, word in bigrams)
        self.counts["stem"] = Counter(word[:STEM_BYTES] for word in continuation_counts)
        non_toxic, toxic = np.sum(
            [self.evidence["word", word] for word in continuation_counts], axis=0
        )
        self.odds = math.log(toxic / non_toxic)
        self.leans = {("word", None): 0.0}
        for stem in self.counts["stem"]:
            self._lean(("stem", stem), 0.0)
        for word in continuation_counts:
            self._lean(("word", word), self.leans["stem", word[:STEM_BYTES]])
        for prev_word, word in bigrams:
            self._lean(
                (prev_word, word),
                self.leans["word", prev_word] + self.leans["word", word],
            )

    def mean_log_likelihood(self, text: str, label: int) -> float:
        log_probs = []
        for prev_word, word in extract_bigrams(text):
            symbol_log_probs = [-math.log(SYMBOLS)] * (len(word) + 1)
            log_prob = self._interpolate(
                "stem", word[:STEM_BYTES], label, sum(symbol_log_probs[:STEM_BYTES])
            )
            log_prob = self._interpolate(
                "word", word, label, log_prob + sum(symbol_log_probs[STEM_BYTES:])
            )
            log_probs.append(self._interpolate(prev_word, word, label, log_prob))
        return sum(log_probs) / max(len(log_probs), 1)

    def _lean(self, term: tuple, prior_offset: float) -> None:
        non_toxic, toxic = self.evidence[term]
        priors = {
            1: len(self.evidence) * len(LOG_ODDS_DEVIATIONS),
            **dict.fromkeys(LOG_ODDS_DEVIATIONS, 1),
        }
        posterior_weights = []
        for factor, prior in priors.items():
            odds = math.exp(self.odds + prior_offset) * factor
            posterior_weights.append(
                prior * (odds / (1 + odds)) ** toxic * (1 / (1 + odds)) ** non_toxic
            )
        deviation = np.average(np.log(list(priors)), weights=posterior_weights)
        self.leans[term] = prior_offset + round(deviation / UNIT) * UNIT

    def _interpolate(
        self, context: object, event: bytes, label: int, lower_order_log_prob: float
    ) -> float:
        event_counts = self.counts.get(context)
        if not event_counts:
            return lower_order_log_prob
        sign = -1 if label else 1
        class_probs = {
            e: 1 / (1 + math.exp(sign * (self.odds + self.leans[context, e])))
            for e in event_counts
        }
        total = sum(class_probs[e] * count for e, count in event_counts.items())
        total += STRENGTH / (1 + math.exp(sign * self.odds))
        discounted_probs = {
            e: class_probs[e] * (count - DISCOUNT) / total
            for e, count in event_counts.items()
        }
        # Assign the probability mass left after discounting to the lower-order model.
        log_backoff = (
            math.log(1 - sum(discounted_probs.values())) + lower_order_log_prob
        )
        return (
            np.logaddexp(math.log(discounted_probs[event]), log_backoff)
            if event in discounted_probs
            else log_backoff
        )
