"""A small character convolutional network that tells credentials from look-alikes.

The network reads a candidate string with the text around it: one-hot character
classes, one convolution, the maximum of each filter, and one linear layer.  A
long candidate is read in overlapping windows, of which the most suspicious
counts, so a credential is found wherever it stands in the string.  The network
is trained in NumPy on labelled findings, its scores are calibrated on findings
held out from training, and its threshold is the highest one that still finds a
required share of the held-out secrets.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import islice

import numpy as np

BEFORE, INSIDE, AFTER = 24, 40, 6
STEP = INSIDE // 2
WIDTH, FILTERS = 5, 24
# Windows scored together; the filters' values at all their places, some 400 KB, stay in a processor's cache.
TOGETHER = 32
CLASSES = "abcdefghijklmnopqrstuvwxyz0123456789 =:_-./+\"'@"
_CODE = np.full(129, len(CLASSES), np.uint8)  # the last for all characters from 128 on
for _i, _c in enumerate(CLASSES):
    _CODE[ord(_c)] = _i
for _i, _c in enumerate(string.ascii_uppercase):
    _CODE[ord(_c)] = len(CLASSES) + 1 + _i
_PAD = len(CLASSES) + 27
_CODE[0] = _PAD
_KINDS = _PAD + 1


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping stretches of at most ``INSIDE`` characters that together cover a candidate to its end."""
    last = max(start, end - INSIDE)
    return [(a, min(a + INSIDE, end)) for a in [*range(start, last, STEP), last]]


def encode(places: list[tuple[str, int, int]]) -> np.ndarray:
    """Character classes of windows (text, start, end) and their surroundings, a row each, with fixed places for each part."""
    parts = [text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:end][:INSIDE].ljust(INSIDE, "\0")
             + text[end:end + AFTER].ljust(AFTER, "\0") for text, start, end in places]
    points = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
    return _CODE[np.minimum(points, 128)].reshape(len(places), BEFORE + INSIDE + AFTER)


@dataclass(frozen=True)
class SecretModel:
    """Trained weights, the two numbers that calibrate scores, and the threshold on probabilities."""

    filters: np.ndarray  # (WIDTH, kinds of characters, FILTERS)
    offset: np.ndarray
    weights: np.ndarray  # two parts: filters' maxima before the candidate, and within and after it
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _values(self, codes: np.ndarray) -> np.ndarray:
        """Each filter's value at each place of each window."""
        steps = codes.shape[1] - WIDTH + 1
        out = self.filters[0].take(codes[:, :steps], axis=0)
        out += self.offset
        for k in range(1, WIDTH):
            out += self.filters[k].take(codes[:, k:k + steps], axis=0)
        return out

    def _maxima(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maxima and, for training, their places."""
        out = np.maximum(self._values(codes), 0)
        at = np.concatenate([out[:, :BEFORE].argmax(axis=1), BEFORE + out[:, BEFORE:].argmax(axis=1)], axis=1)
        return np.take_along_axis(np.concatenate([out, out], axis=2), at[:, None, :], axis=1)[:, 0], at

    def score(self, codes: np.ndarray) -> np.ndarray:
        top = np.empty((len(codes), 2 * FILTERS))
        for i in range(0, len(codes), TOGETHER):
            out = self._values(codes[i:i + TOGETHER])
            top[i:i + TOGETHER, :FILTERS] = out[:, :BEFORE].max(axis=1)
            top[i:i + TOGETHER, FILTERS:] = out[:, BEFORE:].max(axis=1)
        return np.maximum(top, 0) @ self.weights + self.bias

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.score(codes) + self.shift, -40, 40)))

    def judge(self, candidates: list[tuple[str, int, int]]) -> np.ndarray:
        """Calibrated probability that each candidate (text, start, end) holds a secret: the highest of its windows."""
        out = np.zeros(len(candidates))
        places = ((i, t, a, b) for i, (t, start, end) in enumerate(candidates) for a, b in windows(start, end))
        while some := list(islice(places, 4096)):
            chance = self.probability(encode([place for _, *place in some]))
            np.maximum.at(out, [i for i, *_ in some], chance)
        return out


def _best(score: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The place of the highest score in each run of ``sizes`` scores."""
    return np.lexsort((score, np.repeat(np.arange(len(sizes)), sizes)))[np.cumsum(sizes) - 1]


def _fit(codes: list[np.ndarray], labels: np.ndarray, rounds: int, seed: int) -> SecretModel:
    """Fit to the windows of each finding; the label holds for the one with the highest score."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.2, (WIDTH, _KINDS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.2, 2 * FILTERS), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 128)):
            model = SecretModel(params[0], params[1], params[2], float(params[3][0]))
            read = np.concatenate([codes[i] for i in rows])
            top, at = model._maxima(read)
            best = _best(top @ params[2], np.array([len(codes[i]) for i in rows]))
            read, top, at = read[best], top[best], at[best]
            error = (1 / (1 + np.exp(-np.clip(top @ params[2] + params[3][0], -40, 40))) - labels[rows]) / len(rows)
            back = error[:, None] * params[2] * (top > 0)
            grads = [np.zeros_like(params[0]), back[:, :FILTERS].sum(0) + back[:, FILTERS:].sum(0), top.T @ error, error.sum(keepdims=True)]
            which = np.tile(np.arange(FILTERS), 2)
            for k in range(WIDTH):
                np.add.at(grads[0][k], (np.take_along_axis(read, at + k, axis=1), which[None, :]), back)
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return SecretModel(params[0], params[1], params[2], float(params[3][0]))


def train(findings: list[tuple[str, int, int, bool]], recall: float = 0.97, rounds: int = 8, seed: int = 7) -> SecretModel:
    """Fit, calibrate and set the threshold on labelled findings: (text, start, end, is a secret).

    A third of the findings is held out.  On these the scores are calibrated
    by logistic regression, and the threshold is the highest probability at
    which at least ``recall`` of the secrets are found.
    """
    codes = [encode([(t, *w) for w in windows(a, b)]) for t, a, b, _ in findings]
    labels = np.array([float(x) for *_, x in findings])
    held = np.arange(len(labels)) % 3 == 0
    model = _fit([c for c, h in zip(codes, held) if not h], labels[~held], rounds, seed)
    score, truth, scale, shift = np.array([model.score(c).max() for c, h in zip(codes, held) if h]), labels[held], 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(scale * score + shift, -40, 40))) - truth
        scale -= 0.05 * (error * score).mean() / max((score**2).mean(), 1)
        shift -= 0.5 * error.mean()
    secrets = np.sort(1 / (1 + np.exp(-np.clip(scale * score[truth == 1] + shift, -40, 40))))
    threshold = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 0.5
    return SecretModel(model.filters, model.offset, model.weights, model.bias, scale, shift, threshold)


def made_up_findings(n: int = 8000, seed: int = 5) -> list[tuple[str, int, int, bool]]:
    """Labelled findings for training: invented credentials and invented look-alikes in invented text.

    Half are secrets in common formats, after a telling name or in plain text;
    the rest are numbers, addresses, identifiers, versions, dates, rules of
    punctuation and long words, which are put together from parts of syllables.
    Some of either kind stand behind a long path.
    """
    rng = np.random.default_rng(seed)

    def draw(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(list(letters), int(rng.integers(low, high + 1))))

    def word() -> str:
        return "".join(syllables[i] for i in rng.integers(len(syllables), size=int(rng.integers(1, 6))))

    def long_word() -> str:
        out = word()
        while len(out) < 12:
            out += word()
        form = rng.random()
        return (out.upper() if form < 0.2 else out.capitalize() if form < 0.5 else out) + str(rng.choice(["", "", "."]))

    def capitals() -> str:
        # A few syllables, repeated as in headings of text that was put together by machine.
        parts = [word().upper() for _ in range(int(rng.integers(1, 4)))]
        out = ""
        while len(out) < int(rng.integers(12, 24)):
            out += str(rng.choice(parts))
        return out

    def joined(signs: str) -> str:
        return str(rng.choice(list(signs))).join(word() for _ in range(int(rng.integers(3, 7))))

    def camel_case() -> str:
        return word() + "".join(word().capitalize() for _ in range(int(rng.integers(2, 5))))

    onsets = [*"bcdfghjklmnprstvwz", *"tsrdlnm", "", "", "", "ch", "th", "sh", "wh", "st", "tr", "pr", "br", "gr", "pl", "qu", "sch", "pf"]
    vowels = [*"aeiouaeiaeoey", "ie", "ei", "ou", "au", "ea", "io", "eau"]
    codas = [*"nrstlmdx", *[""] * 10, "ng", "nt", "st", "ck", "ch", "rt", "ll", "nd", "th", "ss", "cht", "tz"]
    syllables = ["".join(parts) for parts in zip(*(rng.choice(kind, 5000).tolist() for kind in (onsets, vowels, codas)))]
    lower, digits, hexes = string.ascii_lowercase, string.digits, "0123456789abcdef"
    mixed = string.ascii_letters + digits
    secrets = [
        lambda: draw(hexes, 32, 64), lambda: draw(hexes.upper(), 32, 40), lambda: draw(mixed, 20, 48),
        lambda: draw(mixed + "+/", 28, 60) + "=" * int(rng.integers(0, 3)), lambda: "AKIA" + draw(string.ascii_uppercase + digits, 16, 16),
        lambda: str(rng.choice(["sk_live_", "ghp_", "xoxb-", "pat_"])) + draw(mixed, 20, 36),
        lambda: "eyJ" + draw(mixed, 20, 30) + "." + draw(mixed + "_-", 20, 40), lambda: word() + draw(digits + "_-", 2, 6) + draw(mixed, 8, 12),
        lambda: draw(string.ascii_letters, 16, 40), lambda: draw(lower, 20, 40), lambda: draw(string.ascii_uppercase, 20, 40)]
    others = [
        lambda: draw(digits, 12, 19), lambda: ".".join(draw("123456789", 1, 3) for _ in range(4)),
        lambda: f"{word()}.{draw(digits, 1, 3)}", lambda: f"mail{draw(digits, 1, 2)}.{word()}.com",
        lambda: "-".join(draw(hexes, k, k) for k in (8, 4, 4, 4, 12)), lambda: f"20{draw(digits, 2, 2)}-{draw('01', 2, 2)}-{draw('012', 2, 2)}T{draw('012', 2, 2)}",
        lambda: f"{word()}-{draw(digits, 1, 2)}.{draw(digits, 1, 2)}.{draw(digits, 1, 2)}", lambda: f"/{word()}/{word()}/{word()}{draw(digits, 1, 4)}.{word()}",
        lambda: word() + word() + word() + draw(digits, 1, 4), lambda: f"{word()}_{word()}_{word()}_{draw(digits, 1, 3)}",
        long_word, long_word, long_word, capitals, capitals, lambda: joined("/._-"), camel_case, lambda: str(rng.choice(list("-=._/+"))) * int(rng.integers(12, 80))]
    names = ['password = "', "token: ", 'secret="', "api_key=", "Authorization: Bearer ", "export KEY=", 'passwd: "', '"token": "']
    plain = ["", "", "see ", "id=", "order ", "version ", "from ", "call ", "at "]
    out = []
    for i in range(n):
        secret = i % 2 == 0
        value = (secrets if secret else others)[int(rng.integers(len(secrets if secret else others)))]()
        value += "" if len(value) >= 12 else long_word() if value.isalpha() else "0" * (12 - len(value))
        if rng.random() < 0.15:
            value = "/".join(word() for _ in range(int(rng.integers(4, 14)))) + str(rng.choice(["/", "=", "."])) + value
        name = str(rng.choice(names if secret and rng.random() < 0.6 else plain))
        before = " ".join(word() for _ in range(4)) + " " + name
        out.append((before + value + ('"' if name.endswith('"') else " ") + word(), len(before), len(before) + len(value), secret))
    return out
