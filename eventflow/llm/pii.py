"""Replacement of personal data by keyed surrogates of the same kind and format.

Each detected entity is read as a number in the space of all values of its format and permuted
there with a secret key. A permutation never maps two values to one, so different entities stay
different and every mention of one entity gets the same surrogate, in any document and on any
executor, without a shared table. Given names are permuted among names of the same gender and
script.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.batches import by_bytes, table

#: Common given names by gender and script.
GIVEN_NAMES = {
    "female, latin": "Anna Maria Laura Julia Sarah Emma Sophie Claire Carmen Elena Ingrid Alice Emily Hannah Isabel Camille "
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Margaret Sandra Ashley Donna Michelle Amanda Melissa "
    "Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Olivia Katherine Catherine Helen Rachel Nicole Samantha Christina "
    "Christine Monika Petra Sabine Andrea Claudia Katharina Ursula Birgit Heike Brigitte Marie Nathalie Isabelle Sylvie Céline Aurélie "
    "Élodie Chloé Léa Lucía Marta Pilar Ana Cristina Raquel Beatriz Rocío Francesca Giulia Chiara Valentina Agnieszka Katarzyna Magdalena "
    "Fatima Aisha Priya Mei Yuki Nadia Leila",
    "male, latin": "Peter Thomas Michael David John James Robert Pierre Carlos Hans Klaus Henri Miguel William Daniel Javier "
    "Richard Joseph Charles Christopher Matthew Anthony Steven Andrew Paul Joshua Kenneth Kevin Brian George Timothy Ronald Edward Jason "
    "Jeffrey Ryan Jacob Nicholas Eric Jonathan Stephen Justin Scott Benjamin Samuel Gregory Alexander Patrick Simon Adam Oliver Harry "
    "Stefan Andreas Jürgen Wolfgang Markus Matthias Martin Uwe Dieter Jens Florian Sebastian Jean Philippe Nicolas François Laurent Julien "
    "Antoine Jacques Luc José Juan Antonio Manuel Francisco Luis Pablo Sergio Alejandro Fernando Diego Marco Giovanni Luca Giuseppe "
    "Piotr Krzysztof Tomasz Mohammed Muhammad Ahmed Ali Omar Hassan Ibrahim Raj Wei Hiroshi Kenji",
    "female, cyrillic": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Марина Дарья Ксения Оксана",
    "male, cyrillic": "Иван Сергей Алексей Дмитрий Андрей Николай Михаил Владимир Александр Евгений Павел Виктор Юрий Олег Игорь Максим Константин",
    "female, greek": "Μαρία Ελένη Κατερίνα Σοφία Αικατερίνη Βασιλική Γεωργία Αγγελική Δήμητρα Ιωάννα",
    "male, greek": "Γιώργος Δημήτρης Νίκος Κώστας Γιάννης Παναγιώτης Βασίλης Χρήστος Αλέξανδρος Μιχάλης",
}
#: Forms of address that announce a surname.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"

NAMES = {name: group for group, names in GIVEN_NAMES.items() for name in names.split()}
#: A surrogate letter comes from the same one of these sets as the letter it replaces.
ALPHABETS = [
    "0123456789",
    *(f(x) for x in ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ") for f in (str.lower, str.upper)),
    "áàâäéèêëíìîïóòôöúùûü",
    "ÁÀÂÄÉÈÊËÍÌÎÏÓÒÔÖÚÙÛÜ",
]
SET_OF = {c: x for x in ALPHABETS for c in x}

CAPITALISED = r"[A-ZÀ-ÖØ-ÞΑ-ΩА-Я][a-zß-öø-ÿά-ώа-я]+"
SURNAME = rf"{CAPITALISED}(?:-{CAPITALISED})?"
#: Between two digits of a phone number; not where a card number, date, address or id of its own begins.
GAP = (
    r"(?! +(?:\d{4}[ -]?\d{4}[ -]?\d{4}|\d{4}-\d\d-\d\d|\d{3}-\d\d-\d{4}|\d{1,3}(?:\.\d{1,3}){3}(?![.\d])))[ ./()-]{0,3}"
)
PHONES = (
    r"\+\d{1,3} ?\(\d{3}\) ?\d{3}[ .-]\d{4}",
    rf"(?:\+|00)[1-9](?:{GAP}\d){{7,14}}",  # international: 8 to 15 digits in any grouping
    # National with its leading 0: 9 to 12 digits in any grouping that does not start as a date.
    rf"(?<!\d/)(?!\d\d?[./-]\d\d?[./-](?:\d{{4}}|\d\d)(?!\d|[./-]\d))\(?0[1-9](?:{GAP}\d){{7,10}}",
    r"[6-9]\d\d(?:[ .]\d\d){3}",
    r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
)
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = re.compile(r"(?:\+|00)(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
HEX = "[0-9A-Fa-f]{1,4}"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<secret>(?i:\b(?:password|passwd|pwd|token|secret|api[_-]?key))\s*[=:]\s*[\"']?(?P<secret_value>[^\s\"',;]{6,}))"
    r"|(?P<access_key>\bA[KS]IA[0-9A-Z]{16}\b)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    rf"|(?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?!(?:[0-9A-Fa-f]*:){{8}})(?:{HEX}(?::{HEX})*)?::(?:{HEX}(?::{HEX})*)?)(?![\w:]|\.\d))"
    r"|(?P<card>(?<![\d.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-]))"
    r"|(?P<national_id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    rf"|(?P<phone>(?<![\w.+-])(?:{'|'.join(PHONES)})(?![\w-]))"
    rf"|(?P<name>\b(?=[A-ZÀ-ÞΑ-ΩА-Я])(?:(?:{'|'.join(TITLES.split())})\.? (?P<addressed>(?:(?:{'|'.join(NAMES)}) )?{SURNAME})"
    rf"|(?P<full>(?:{'|'.join(NAMES)}) {SURNAME})))"
)
#: A text without any of these holds no entity; RE2 finds them far faster than the full pattern.
HINT = rf"[0-9@=:]|A[KS]IA[A-Z]|\b(?:{'|'.join([*TITLES.split(), *NAMES])})\b|[Α-ΩА-Я]"


class Surrogates:
    """Keyed surrogates; the same key gives the same surrogate everywhere."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def draw(self, *parts: object) -> int:
        data = "\x00".join(map(str, parts)).encode("utf-8", "surrogatepass")
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def permute(self, number: int, size: int, kind: str) -> int:
        """A keyed permutation of 0..size-1: a Feistel network, repeated until it lands inside."""
        side = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(number, side)
            for turn in range(4):
                left, right = right, (left + self.draw(kind, size, turn, right)) % side
            number = left * side + right
            if number < size:
                return number

    def spell(self, text: str, kind: str, sets: list[str] | None = None) -> str:
        """Another text of the same shape: each character is drawn from its own set, others stay."""
        sets = sets or [SET_OF.get(c, c) for c in text]
        number, size = 0, 1
        for c, choices in zip(text, sets, strict=True):
            number, size = number * len(choices) + choices.index(c), size * len(choices)
        if size == 1:
            return text
        number, out = self.permute(number, size, f"{kind}:{len(text)}"), []
        for choices in reversed(sets):
            number, at = divmod(number, len(choices))
            out.append(choices[at])
        return "".join(reversed(out))

    def given_name(self, name: str) -> str:
        """The next name in a keyed order of the names of the same gender and script."""
        ring = sorted(GIVEN_NAMES[NAMES[name]].split(), key=lambda x: self.draw("given", x))
        return ring[(ring.index(name) + 1) % len(ring)]

    def digits(self, text: str, kind: str, fixed: int = 0) -> str:
        """New digits for all but the first ``fixed``; a leading digit stays among 0-1 or 2-9.

        A phone number's first new digit also stays 0 or 1 if it was: these are dialling prefixes.
        """
        sets, seen = [], 0
        for i, c in enumerate(text):
            seen += c.isdigit()
            first = kind == "phone" and seen == fixed + 1
            leads = c.isdigit() and (first or not text[i - 1 : i].isdigit())
            sets.append(c if not c.isdigit() or seen <= fixed or (first and c in "01") else SET_OF[c] if not leads else "01" if c in "01" else "23456789")
        return self.spell(text, kind, sets)

    def card(self, text: str) -> str:
        """A number of the same network whose check digit is right if, and only if, it was before."""

        def check(number: str) -> int:
            tail = [int(c) for c in number if c.isdigit()][-2::-1]
            return -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(tail)) % 10

        body = self.digits(text[:-1], "card", 1)
        return body + str((check(body + "0") + int(text[-1]) - check(text)) % 10)

    def ip(self, text: str) -> str:
        """An address in the same private network, or another public address."""
        parts = [int(x) for x in text.split(".")]
        public = [x for x in range(1, 224) if x not in (10, 127, 169, 172, 192)]
        kept = 0 if parts[0] in public else 2 if parts[0] in (169, 172, 192) else 1
        sets = [public if i == 0 and not kept else [x] if i < kept else list(range(256)) for i, x in enumerate(parts)]
        number, size = 0, 1
        for x, choices in zip(parts, sets, strict=True):
            number, size = number * len(choices) + choices.index(x), size * len(choices)
        number, out = self.permute(number, size, f"ip:{parts[:kept]}"), []
        for choices in reversed(sets):
            number, at = divmod(number, len(choices))
            out.append(str(choices[at]))
        return ".".join(reversed(out))

    def ipv6(self, text: str) -> str:
        """An address of the same shape and scope, in lower case."""
        sets, text = [], text.lower()
        for i, c in enumerate(text):
            leads = text[i - 1 : i] in ("", ":")
            kept = c == ":" or i == 0 or (i < 4 and text[0] == "f") or (leads and c == "0")
            sets.append(c if kept else "123456789abcdef" if leads else "0123456789abcdef")
        return self.spell(text, "ipv6", sets)

    def name(self, text: str) -> str:
        first, _, rest = text.partition(" ")
        if rest and first in NAMES:
            return f"{self.given_name(first)} {self.spell(rest, 'surname')}"
        return self.spell(text, "surname")

    def of(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.partition("@")
            return f"{self.spell(local, 'local')}@{self.spell(domain, 'domain')}.example"  # a reserved domain
        if kind == "secret" and re.fullmatch("[0-9a-f]+", text):
            return self.spell(text, kind, ["0123456789abcdef"] * len(text))
        if kind == "access_key":
            return text[:4] + self.spell(text[4:], kind, ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"] * 16)
        if kind == "iban":
            return text[:4] + self.spell(text[4:], text[:4])
        if kind == "phone":
            country = CALLING_CODE.match(text)
            return self.digits(text, kind, len(country[0].lstrip("+")) if country else 0)
        if kind == "national_id":
            return self.digits(text, kind)
        return {"card": self.card, "ip": self.ipv6 if ":" in text else self.ip, "name": self.name}.get(kind, lambda x: self.spell(x, kind))(text)

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, int]]]:
        """The text with surrogates, and for each: its kind, itself and a keyed trace of the original."""
        out, found, last = [], [], 0
        surnames: dict[str, str] = {}
        given: dict[str, str] = {}
        for m in PATTERN.finditer(text):
            group = m.lastgroup if m.lastgroup in ("email", "access_key", "iban", "ip", "ipv6", "card", "national_id", "phone") else "secret" if m["secret"] else "name"
            part = {"secret": "secret_value", "name": "addressed" if m["addressed"] else "full"}.get(group, group)
            kind = "ip" if group == "ipv6" else group
            start, end = m.span(part)
            value = m[part].lower() if kind == "ip" else m[part]
            new = self.of(kind, value)
            if kind == "name":
                surnames[value.rpartition(" ")[2]] = new.rpartition(" ")[2]
                if " " in value:
                    given[value.partition(" ")[0]] = new.partition(" ")[0]
            out += [text[last:start], new]
            found.append((kind, new, self.draw("trace", kind, value) >> 193))
            last = end
        out.append(text[last:])
        people = given | surnames
        if people:  # other mentions by surname or given name alone refer to the same person; surrogates stay
            again = re.compile(rf"\b(?:{'|'.join(map(re.escape, people))})\b")
            out[::2] = [again.sub(lambda m: people[m[0]], x) for x in out[::2]]
        text = "".join(out)
        return text, found


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data and secrets in every whole text.

    Found are e-mail addresses, phone and card numbers, IP addresses of both versions, national ids, IBANs, access
    keys, passwords and tokens after their label, and names after a form of address or starting
    with a common given name. All columns of ``docs`` are kept; ``text_col`` holds the new text
    and ``entities`` (replaced if it exists) lists kind, surrogate and ``trace``, a keyed number that is equal for
    mentions of the same original. A null text stays null, with no entities.
    """
    entity = "array<struct<kind:string,surrogate:string,trace:bigint>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string()), ("trace", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key.encode())
        for batch in by_bytes(batches, text_col):
            texts = batch.column(text_col)
            hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
            done = [
                surrogates.replace(t) if h else (t, [])
                for t, h in zip(texts.to_pylist(), hinted, strict=True)
            ]
            listed = [[dict(zip(("kind", "surrogate", "trace"), e, strict=True)) for e in found] for _, found in done]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns[text_col] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(listed, kind)], names=[*columns, "entities"])

    docs = docs.drop("entities")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{schema}, entities {entity}")


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original, from the ``entities`` of ``pseudonymise``: none."""
    found = replaced.select(F.explode("entities").alias("e")).select("e.*").groupBy("kind", "surrogate")
    return found.agg(F.min("trace").alias("a"), F.max("trace").alias("b")).where("a != b").select("kind", "surrogate")


def release_key(spark: SparkSession) -> str:
    """The key set as ``spark.eventflow.surrogateKey``; without one, a new key that nobody can repeat."""
    return spark.conf.get("spark.eventflow.surrogateKey", None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, release_key(spark)).withColumn("n_entities", F.size("entities"))
