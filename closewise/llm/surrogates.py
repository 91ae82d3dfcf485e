"""Replacement of personal data and secrets by surrogates of the same kind.

Every entity found in any document is listed once, gets a surrogate drawn from a keyed hash, and keeps it in
all documents, so texts still tell who is who.  Surrogates keep the form of the entity: its length, letter case
and separators, a card's check digit, a name's script and gender.  Before any text is changed, surrogates that
two entities share, or that are themselves an entity of the corpus, are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewise.functions.frames import let
from closewise.llm.scratch import checkpointed, unused

_TITLES = {
    "woman": "Mrs|MRS|Ms|MS|Miss|Madam|Lady|Dame|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|Dra|Senhora|Dona|Signora|Signorina"
             "|[Гг]-жа|[Гг]оспожа",
    "man": r"Mr|MR|Messrs|Sir|Lord|Herrn?|Monsieur|M(?=\. )|Señor|Sr|Don|Senhor|Signor|Sig|[Гг]-н|[Гг]осподин",
    "either": r"Mx|Dr|DR|Doctor|Prof|Professor|Rev|Reverend|Docteur|Professeur|Doktor|Professorin|Dott|Dottor|Profesora?|Doctora|[Дд]октор|[Пп]рофессор"}
_TITLE = (rf"(?=[MLDFSHPRГгДдПп])(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(_TITLES.values())})(?:\.\s{{0,3}}|\s{{1,3}})"
          r"(?:(?:med|phil|jur|rer|nat)\.\s{0,3})*+)++")
# Words that follow a name or "Dr." for "Drive" at the start of a sentence, and are no names.
_NO_NAME = r"(?!(?:The|This|That|These|Those|They|It|We|And|But|If|There|When|Der|Die|Das|Und|Les|Il|Elle|Los|Las)(?!\p{L}))"
_WORD = r"(?<![\p{L}\p{M}\p{N}_])\p{Lu}[\p{L}\p{M}]+"
_BEFORE = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|bin|al) |\p{Lu}\. ?|\p{Lu} )*"    # particles and initials
_PART = rf"{_BEFORE}{_NO_NAME}(?:\p{{Lu}}['’])?{_WORD}(?:[-'’]{_WORD})*+"
_PERSON = rf"{_TITLE}{_PART}(?: {_PART})*+"
_SECRET = r"""\b(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?"""
# Kinds of entities in the order in which they are tried at a place of the text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "key": r"\bAKIA[0-9A-Z]{16}\b|\b(?:sk|pk|ghp|gho)[-_][0-9A-Za-z_-]{16,}",
    "private key": r"(?<=PRIVATE KEY-----)[^-]{16,}+",
    "secret": _SECRET + r"""[^\s"']{6,}""",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?|[0-9A-Z]{11,30})(?![\p{L}\p{N}])",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?=[0-9A-Fa-f:]*::)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?<![\w.,+-])(?:[2-6]\d{12,18}|[2-6]\d{3}(?: \d{4}){3}|[2-6]\d{3}(?:-\d{4}){3}|3\d{3} \d{6} \d{5})(?![\w-]|[ .,]\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
             r"|(?<![\w.,+-])(?<!\d )(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-]|[ .,]\d)"
             r"|(?<![\w.,+-])(?<!\d )0(?:\d(?:[ .-]\d\d){4}|\d{2,4}[ -]\d{3,4}[ -]?\d{3,4})(?![\w-]|[ .,]\d)",
}
_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_ANY = f"{_ENTITY}|{_PERSON}"
# What every entity has some of, to pass over most texts quickly.
_HINT = (r"@|\d[\d .()-]{5,}\d|[A-Z]{2}\d\d[ 0-9A-Z]|[0-9A-Fa-f]:[0-9A-Fa-f:]|PRIVATE KEY--|AKIA|(?i:passw|secret|token|api_?key)|[-_][0-9A-Za-z_-]{16}|" + _TITLE)
# The start of an entity that stays: names of secrets, country codes and kinds of keys.
_STAYS = rf"""^(?:{_SECRET}|\+\d{{1,3}}(?=\D)|1(?=[ .-]\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}$)|AKIA|(?:sk|pk|ghp|gho)[-_])"""
# Syllables of invented names by script, and how given names of women and men end.
_SYLLABLES = {"latin": "ba be da do fa ga ka ke la le lo ma me mi na ne no pa ra re ri ro sa se ta te ti to va vi",
              "cyrillic": "ба бе да до га ка ке ла ле ло ма ме ми на не но па ра ре ри ро са се та те ти то ва ви"}
_ENDINGS = {("latin", "woman"): "na", ("latin", "man"): "ro", ("cyrillic", "woman"): "на", ("cyrillic", "man"): "ро"}
_TRIES = 50
_STRICT = 20                # tries in which no surrogate may be a value of the corpus
_HEXADECIMAL = 8            # characters from which a text of digits and letters up to f is taken for a number


def _draw(seed: Column, i: Column | int, n: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(n)).cast("int")


def _same_form(value: Column, seed: Column, hexadecimal: Column | None = None) -> Column:
    """Digits for digits and letters for letters of the same case; hexadecimal text stays so."""
    if hexadecimal is None:
        plain = F.regexp_replace(value, "[^0-9A-Za-z]", "")
        hexadecimal = (F.length(plain) >= _HEXADECIMAL) & plain.rlike("^(?=.*[0-9])(?:[0-9a-f]+|[0-9A-F]+)$")

    def swap(c: Column, i: Column) -> Column:
        letter = F.when(hexadecimal, _draw(seed, i, 6)).otherwise(_draw(seed, i, 26))
        return (F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.char(letter + 65))
                .when(c.rlike(r"\p{L}"), F.char(letter + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _card(value: Column, seed: Column) -> Column:
    """A number of the same form and first digit whose check digit is right."""
    inner = _same_form(F.substring(value, F.lit(2), F.length(value) - 2), seed)

    def checked(body: Column) -> Column:
        digits = F.split(F.reverse(F.regexp_replace(body, "[^0-9]", "")), "")
        doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int"))),
                            F.lit(0), lambda a, b: a + b)
        return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))

    return let(F.concat(F.left(value, F.lit(1)), inner), checked)


def _iban(value: Column, seed: Column) -> Column:
    """An account number of the same country and form whose two check digits are right."""
    def checked(body: Column) -> Column:
        code = lambda c: F.conv(c, 36, 10).cast("int")
        digits = F.split(F.concat(F.regexp_replace(body, " ", ""), F.left(value, F.lit(2)), F.lit("00")), "")
        rest = F.aggregate(F.transform(digits, code), F.lit(0), lambda a, d: (a * F.when(d > 9, 100).otherwise(10) + d) % 97)
        return F.concat(F.left(value, F.lit(2)), F.lpad((98 - rest).cast("string"), 2, "0"), body)

    return let(_same_form(F.substring(value, F.lit(5), F.length(value)), seed), checked)


def _is_name(value: Column) -> Column:
    return value.rlike(r"^[\p{L}\p{M}]+$")


def _name(word: Column, given: Column, key: Column, tries: int) -> Column:
    """An invented name in the same script and lower case; `given` is the gender that a given name shows, or null.

    Names get longer with the tries, so there are enough for any number of people.
    """
    seed = F.sha2(F.concat_ws("\n", key, word, F.lit(str(tries))), 256)

    def made(script: str) -> Column:
        syllables = _SYLLABLES[script].split()
        ending = F.when(given == "woman", _ENDINGS[script, "woman"]).when(given == "man", _ENDINGS[script, "man"]).otherwise("")
        return let(seed, lambda s: F.concat(*[F.get(F.array(*map(F.lit, syllables)), _draw(s, i, len(syllables))) for i in range(4 + tries // 3)], ending))

    return F.when(word.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))


def surrogate(value: Column, given: Column, key: Column, tries: int) -> Column:
    """The surrogate of an entity or a word of a name at the given try.  Its kind shows in the value itself."""
    stays = F.regexp_extract(value, _STAYS, 0)
    rest = F.substring(value, F.length(stays) + 1, F.length(value))
    seed = F.sha2(F.concat_ws("\n", key, rest, F.lit(str(tries))), 256)
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (1 + _draw(seed, i, 254)).cast("string")), ".")
    ending = F.regexp_extract(value, r"\.\p{L}+$", 0)
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    # Addresses get longer with the tries, as there may be no other of their form.
    longer = F.concat(F.lit(""), *[F.char(_draw(seed, -1 - i, 26) + 97) for i in range(tries // 3)])
    return (F.when(is_a("email"), F.concat(longer, _same_form(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), seed), ending))
            .when(is_a("ip"), octets).when(is_a("card"), _card(value, seed)).when(is_a("iban"), _iban(value, seed))
            .when(is_a("ipv6"), _same_form(value, seed, F.lit(True)))
            .when(_is_name(value), _name(value, given, key, tries))
            .otherwise(F.concat(stays, _same_form(rest, seed))))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for entities and words of names (`values`): no surrogate twice, and none that is a value itself.

    Where nearly all numbers of a form occur, surrogates are still distinct, but may be values of the corpus (which are
    replaced themselves); and where even those run out, the last ones are hexadecimal digests.
    `given` is the gender of the title before a given name, else null.  A word that has both is drawn without gender.
    """
    gender = F.when(F.min("given") == F.max("given"), F.min("given")).alias("given")
    values = waiting = checkpointed(values.groupBy("value").agg(gender))
    taken = checkpointed(values.limit(0).select("value", F.col("value").alias("surrogate")))
    for tries in range(_TRIES):
        drawn = waiting.select("value", surrogate(F.col("value"), F.col("given"), F.lit(key), tries).alias("surrogate"))
        if tries < _STRICT:
            drawn = drawn.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        free = (drawn.where("surrogate != value").join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("value").alias("value")))
        taken = checkpointed(taken.unionByName(free))
        waiting = checkpointed(waiting.join(taken, "value", "left_anti"))
        if waiting.isEmpty():
            return taken
    return taken.unionByName(waiting.select("value", F.sha2(F.concat_ws("\n", F.lit(key), "value"), 256).alias("surrogate")))


def _members(found: DataFrame) -> DataFrame:
    """`found` (_doc, value) with the words of names, in lower case, in place of persons; `given` as in `assign_surrogates`."""
    person = F.col("value").rlike(f"^{_PERSON}$")
    title = F.regexp_extract("value", f"^{_TITLE}", 0)
    gender = F.when(title.rlike(rf"(?<!\p{{L}})(?:{_TITLES['woman']})(?!\p{{L}})"), "woman").when(
        title.rlike(rf"(?<!\p{{L}})(?:{_TITLES['man']})(?!\p{{L}})"), "man")
    name = F.substring("value", F.length(title) + 1, F.length("value"))
    words = (found.where(person).select("_doc", name.alias("name"), gender.alias("gender"))
             .select("_doc", "gender", F.array_distinct(F.regexp_extract_all(F.regexp_extract("name", "^.* ", 0), F.lit(_WORD), F.lit(0))).alias("first"),
                     F.explode(F.array_distinct(F.regexp_extract_all("name", F.lit(_WORD), F.lit(0)))).alias("word")))
    return found.where(~person).select("_doc", "value", F.lit(None).cast("string").alias("given")).unionByName(
        words.select("_doc", F.lower("word").alias("value"), F.when(F.array_contains("first", F.col("word")), F.col("gender")).alias("given")))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with surrogates for e-mail addresses, keys, secrets, IP addresses, card, account, identity and phone
    numbers, and names; all other text is unchanged.

    A name is found after a title.  Each of its words is then replaced wherever the document has it with a capital
    letter, so later mentions without the title still fit; initials stay.

    Takes doc_id and text; all columns are kept.  The same `key` gives the same surrogates for the same documents.
    Null and empty texts stay as they are, and a repeated row is changed in the same way each time.
    """
    has = F.coalesce(F.col("text").rlike(_HINT) & F.col("text").rlike(_ANY), F.lit(False))
    doc = F.coalesce(F.col("doc_id").cast("string"), F.md5("text"))
    found = documents.where(has).select(doc.alias("_doc"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))).alias("value"))
    members = checkpointed(_members(checkpointed(found.distinct())).distinct())
    pairs = F.map_from_entries(F.collect_set(F.struct("value", "surrogate")))
    of, new, named = unused(documents, "_doc", "_new", "_named")
    known = (members.join(assign_surrogates(members, key), "value").groupBy(F.col("_doc").alias(of))
             .agg(pairs.alias(new), F.max(_is_name(F.col("value"))).alias(named)))
    # Only documents with names are cut at every word that may be one.
    cut = F.when(F.col(named), f"{_ENTITY}|{_WORD}").otherwise(_ENTITY)

    def replaced(old: Column) -> Column:
        word = F.try_element_at(new, F.lower(old))
        return F.when(_is_name(old), F.coalesce(F.when(old == F.upper(old), F.upper(word)).otherwise(F.initcap(word)), old)).otherwise(
            F.coalesce(F.try_element_at(new, old), F.lit("")))

    text = let(F.regexp_extract_all("text", cut, F.lit(0)), lambda old: F.array_join(F.transform(F.split("text", cut), lambda part, i: F.concat(
        part, F.coalesce(replaced(F.get(old, i)), F.lit("")))), ""))
    changed = documents.where(has).join(known, doc == F.col(of)).withColumn("text", text)
    return documents.where(~has).unionByName(changed.select(documents.columns))
