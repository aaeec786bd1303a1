"""Personal data replaced by surrogates that read like the original.

Every detected value gets one replacement in the whole corpus, drawn from a keyed hash, so that
repeated mentions stay linked while the key holder alone can repeat the mapping. A replacement
keeps its original's kind and format: digits stay digits, letters keep case and alphabet, a name
keeps its title, gender and script, card and account numbers keep valid checksums. No two values share
a replacement, apart from spellings of one name in other case, and no replacement is a value that
occurs in the corpus.

Surnames are replaced one to one, and so are the given names of each surname, so that families,
people and mentions without a given name stay linked. Digits without a card's or an account's
checksum are no personal data and stay. People whom the corpus never shows with a title stay too.

Null texts stay null; texts without personal data stay as they are. Equal texts are treated once,
however many rows hold them. All columns of the input are kept; ``n_replaced`` is added (and
replaces a column of that name).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.storage import stored

MALE_TITLES = "Mr Herr Monsieur Señor господин".split()
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mademoiselle Señora Señorita госпожа".split()
OTHER_TITLES = "Dr Prof".split()

#: Given names by script and gender.
GIVEN = {
    ("latin", "m"): "Adam Carl David Emil Felix Henri Ivan Jonas Karim Leon Marco Noah Oscar Paul Robin Simon Tomas Victor".split(),
    ("latin", "f"): "Alma Clara Dora Elena Fanny Greta Helena Irene Julia Karla Laura Maria Nina Olga Paula Rosa Sara Vera".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман".split(),
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Ирина Клара Лидия Мария Нина Ольга Полина Раиса".split(),
}
#: Syllables that surnames are made of.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo wa zo".split(),
    "cyrillic": "ба бе бо да де до га го ка ке ко ла ле ло ма ме мо на не но па пе ра ре ро са се со та те то ва ве во за зо".split(),
}

#: Phone numbers as they are written inside a country, one separator throughout.
NATIONAL_PHONES = (
    r"(?:1-)?[2-9]\d{2}-\d{3}-\d{4}", r"(?:1\.)?[2-9]\d{2}\.\d{3}\.\d{4}", r"(?:1 )?[2-9]\d{2} [2-9]\d{2} \d{4}",
    r"0[1-9](?: \d{2}){4}", r"0[1-9](?:\.\d{2}){4}", r"0[1-9](?:-\d{2}){4}", r"0[1-9]\d{8,9}",
    r"\(?0[1-9]\d{1,4}\)?(?: ?/ ?|[ -])\d{3,8}(?:[ -]\d{2,4}){0,3}", r"[6-9]\d{2}(?: \d{2}){3}",
)

_TITLE = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
_NAME = r"\p{Lu}[\p{L}'’-]+"
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}",
    "phone": r"(?<![\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\p{N}+])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
             rf"|(?<![\p{{L}}\p{{N}}+/:(-])(?<!\d[. ])(?:{'|'.join(NATIONAL_PHONES)})(?![\p{{L}}\p{{N}}]|[ .:/-]\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?:[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){7}|[23Ff][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{1,4}){0,6}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}:])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?:(?: (?=[A-Z]{0,3}\d))?[A-Z0-9]{4}){2,6}(?:(?: (?=[A-Z]{0,2}\d))?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: (?!(?:{_TITLE})\P{{L}}){_NAME}){{0,2}}",
}
"""What counts as personal data, in order of precedence."""

PATTERN = "|".join(f"(?:{p})" for p in KINDS.values())
POSSESSIVE = "['’][sS]?$"
CAPITALISED = rf"(?<!\p{{L}}){_NAME}(?: {_NAME})+"
"""Words in which names without a title are sought."""


def _digest(key: str, *parts: Column) -> Column:
    """512 keyed bits as hex digits."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 512)


def _number(digest: Column, i: Column | int) -> Column:
    """The i-th of 63 numbers below 65,536 in a digest."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(63)) * 2 + 1
    return F.conv(F.substr(digest, at.cast("int"), F.lit(4)), 16, 10).cast("int")


def _pick(choices: list[str] | str, n: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in choices]), n % len(choices))


def _same_format(value: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Each digit becomes a digit and each letter a letter of its case and alphabet; the rest stays."""
    cyrillic = "абвгдежзиклмнопрстуфхцчшэюя"

    def of(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        return (F.when(c.between("0", "9"), _pick("0123456789", n))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(c == F.lower(c), _pick(cyrillic, n)).otherwise(_pick(cyrillic.upper(), n)))
                .when(c.rlike(r"\p{Lu}"), _pick(letters.upper(), n))
                .when(c.rlike(r"\p{L}"), _pick(letters, n)).otherwise(c))

    return F.array_join(F.transform(F.array_remove(F.split(value, ""), ""), of), "")


def _characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _luhn(number: Column) -> Column:
    """Checksum of a card number: its digits' sum with every second one doubled, modulo ten; 0 if valid."""
    def value(c: Column, i: Column) -> Column:
        digit = c.cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    digits = _characters(F.reverse(F.regexp_replace(number, r"\D", "")))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, v: total + v) % 10


def _card(value: Column, digest: Column) -> Column:
    """The last digit makes the checksum valid."""
    most = F.regexp_replace(_same_format(value, digest), r"\d$", "")
    return F.concat(most, F.pmod(-_luhn(F.concat(most, F.lit("0"))), F.lit(10)).cast("string"))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters read as 10 to 35 and the first four characters last; 1 if valid."""
    plain = F.replace(account, F.lit(" "))
    numbers = F.transform(_characters(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))),
                          lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(numbers, F.lit(0), lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97)


def _iban(value: Column, digest: Column) -> Column:
    """The country stays, and the two digits behind it make the checksum valid."""
    country, account = F.substr(value, F.lit(1), F.lit(2)), _same_format(F.substr(value, F.lit(5)), digest)
    check = F.lit(98) - _remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), account)


def _email(value: Column, digest: Column, attempt: Column) -> Column:
    """A mailbox of the same form, in a domain reserved for examples so that it reaches nobody.

    Every further attempt adds a syllable to the domain, for there are few short addresses.
    """
    local, host = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    more = F.when(attempt > 0, F.array_join(_syllables("latin", digest, attempt - 1), "")).otherwise("")
    name = F.concat(_same_format(F.split_part(host, F.lit("."), F.lit(1)), F.reverse(digest)), more)
    out = F.concat(_same_format(local, digest), F.lit("@"), name, F.lit(".example."),
                   F.when(F.lower(host).endswith(".org"), "org").when(F.lower(host).endswith(".net"), "net").otherwise("com"))
    return F.when(value == F.upper(value), F.upper(out)).otherwise(out)


def _phone(value: Column, digest: Column) -> Column:
    """The country code or leading zero stays, all other digits change."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\(?0", 0)
    return F.concat(code, _same_format(F.substr(value, F.length(code) + 1), digest))


def _ip(value: Column, digest: Column) -> Column:
    return F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_number(digest, i * 3) % 254 + 1).cast("string")), ".")


def _ipv6(value: Column, digest: Column) -> Column:
    """An address in the range reserved for documentation."""
    out = F.concat(F.lit("2001:db8:"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.lower(F.hex(_number(digest, i * 4)))), ":"))
    return F.when(value.rlike("[A-F]"), F.upper(out)).otherwise(out)


def _syllables(script: str, digest: Column, last: Column) -> Column:
    """Syllables 0 to ``last`` of a digest, as an array."""
    return F.transform(F.sequence(F.lit(0), last), lambda i: _pick(SYLLABLES[script], _number(digest, i * 3)))


def _by_script(word: Column, draw: Callable[[str], Column]) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), draw("cyrillic")).otherwise(draw("latin"))


def _surname(key: str) -> Column:
    """Every further attempt draws a longer name, so that there are enough for any number of families."""
    digest = _digest(key, F.lit("surname"), F.col("original"), F.col("attempt"))
    return _by_script(F.col("original"), lambda script: F.array_join(_syllables(script, digest, F.col("attempt") + 3), ""))


def _given_name(key: str) -> Column:
    """A name of the same gender, made longer by every further attempt."""
    digest, attempt = _digest(key, F.lit("given"), F.col("original"), F.col("attempt")), F.col("attempt")

    def draw(script: str) -> Column:
        first = F.when(F.col("female"), _pick(GIVEN[script, "f"], _number(digest, 0))).otherwise(_pick(GIVEN[script, "m"], _number(digest, 0)))
        more = F.when(attempt > 0, F.array_join(_syllables(script, F.reverse(digest), attempt - 1), "")).otherwise("")
        return F.lower(F.concat(first, more))

    return _by_script(F.col("original"), draw)


def _in_case_of(name: Column, surrogate: Column) -> Column:
    """``surrogate`` with each word in capitals where the word of ``name`` is."""
    return F.array_join(F.zip_with(F.split(name, " "), F.split(surrogate, " "),
                                   lambda w, s: F.when(w == F.upper(w), F.upper(s)).otherwise(s)), " ")


def _value(key: str) -> Column:
    """The replacement of a value that is no name."""
    kind, value, attempt = F.col("kind"), F.col("original"), F.col("attempt")
    digest = _digest(key, kind, F.lower(value), attempt)  # spellings in other case stay linked
    return (F.when(kind == "email", _email(value, digest, attempt)).when(kind == "phone", _phone(value, digest))
            .when(kind == "ipv6", _ipv6(value, digest)).when(kind == "ip", _ip(value, digest))
            .when(kind == "card", _card(value, digest)).when(kind == "iban", _iban(value, digest))
            .when(kind == "secret", _same_format(value, digest, "abcdef")).otherwise(_same_format(value, digest)))


def _draw(originals: DataFrame, surrogate: Column, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows with a column ``original`` get a ``surrogate`` of their own among rows with equal ``within``.

    Draws again for everything whose surrogate another row holds or that itself is an original; of several
    with one surrogate the earliest draw, then the smallest keeps it.
    """
    columns, place = originals.columns, [*within, "surrogate"]
    own = F.struct(*columns)
    drawn = originals.withColumn("attempt", F.lit(0))
    while True:
        drawn = stored(drawn.select(*columns, "attempt", surrogate.alias("surrogate")))
        holders = drawn.groupBy(*place).agg(F.min(F.struct("attempt", own.alias("own")))["own"].alias("holder"))
        real = drawn.select(*within, F.col("original").alias("surrogate"), F.lit(True).alias("real")).distinct()
        clash = F.col("real").isNotNull() | (F.col("holder") != own)
        checked = drawn.join(holders, place).join(real, place, "left").withColumn("clash", clash)
        if checked.where("clash").isEmpty():
            return drawn.drop("attempt")
        drawn = checked.select(*columns, (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _people(values: DataFrame) -> DataFrame:
    """Rows (value, given, surname, female): names with a title, in small letters.

    A title without gender takes the one that the corpus shows for the full name, else for the given name.
    """
    title = F.regexp_extract("value", r"^[^ .]+", 0)
    name = F.regexp_replace(F.lower(F.regexp_replace("value", r"^[^ ]+ ", "")), POSSESSIVE, "")
    words = F.split("name", " ")
    people = stored(values.select("value", name.alias("name"), F.when(title.isin(FEMALE_TITLES), True).when(title.isin(MALE_TITLES), False).alias("shown"))
                    .select("value", "name", "shown", F.slice(words, 1, F.size(words) - 1).alias("given"), F.element_at(words, -1).alias("surname"))
                    .withColumn("first", F.get("given", F.lit(0))))
    shown = people.where("shown is not null and first is not null")
    by_name = shown.groupBy("name").agg(F.when(F.min("shown") == F.max("shown"), F.min("shown")).alias("by_name"))
    by_given = shown.groupBy("first").agg((F.avg(F.col("shown").cast("int")) > 0.5).alias("by_given"))
    listed = F.initcap("first").isin(GIVEN["latin", "f"] + GIVEN["cyrillic", "f"])
    return (people.join(by_name, "name", "left").join(by_given, "first", "left")
            .select("value", "given", "surname", F.coalesce("shown", "by_name", "by_given", listed, F.lit(False)).alias("female")))


def _name_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Rows (value, surrogate) for names with a title."""
    people = stored(_people(values))
    surnames = _draw(people.select(F.col("surname").alias("original")).distinct(), _surname(key))
    words = people.select("value", "surname", "female", F.posexplode("given").alias("at", "original"))
    given = _draw(words.select("surname", "original", "female").distinct(), _given_name(key), ("surname",))
    by_value = (words.join(given, ["surname", "original", "female"]).groupBy("value")
                .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda w: w["surrogate"]).alias("new_given")))
    new = F.initcap(F.array_join(F.concat(F.coalesce("new_given", F.array().cast("array<string>")), F.array("surrogate")), " "))
    title, ending = F.regexp_extract("value", r"^[^ ]+ ", 0), F.regexp_extract("value", POSSESSIVE, 0)
    name = F.regexp_replace(F.substr("value", F.length(title) + 1), POSSESSIVE, "")
    return (people.join(surnames.withColumnRenamed("original", "surname"), "surname").join(by_value, "value", "left")
            .select("value", F.concat(title, _in_case_of(name, new), ending).alias("surrogate")))


def assign(values: DataFrame, key: str) -> DataFrame:
    """Distinct values (value) to rows (value, kind, surrogate), one to one but for the case of names.

    Numbers whose checksum is wrong for their kind are left out.
    """
    value = F.col("value")
    kind = F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()], F.lit("other"))
    valid = F.when(F.col("kind") == "card", _luhn(value) == 0).when(F.col("kind") == "iban", _remainder(value) == 1).otherwise(True)
    known = stored(values.select("value", kind.alias("kind")).where(valid))
    others = _draw(known.where("kind <> 'name'").select("kind", value.alias("original")), _value(key))
    names = _name_surrogates(known.where("kind = 'name'").select("value"), key)
    return (others.select(F.col("original").alias("value"), "kind", "surrogate")
            .unionByName(names.select("value", F.lit("name").alias("kind"), "surrogate")))


def _full_names(chosen: DataFrame) -> DataFrame:
    """Rows (name, new): full names that the corpus shows with a title, in small letters, and their surrogates."""
    bare = lambda c: F.regexp_replace(F.regexp_replace(c, r"^[^ ]+ ", ""), POSSESSIVE, "")
    name = F.lower(bare(F.col("value")))
    return (chosen.where(F.col("kind") == "name").where(name.contains(" "))
            .groupBy(name.alias("name")).agg(F.min(F.initcap(bare(F.col("surrogate")))).alias("new")))


def _untitled(texts: DataFrame, text: Column, keys: list[str], names: DataFrame) -> DataFrame:
    """Rows (*keys, __names): the names of ``names`` in each text as it spells them, longest first, with surrogates."""
    words = F.split("run", " ")
    windows = F.flatten(F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.array(F.slice(words, i, 2), F.slice(words, i, 3))))
    spelled = (texts.select(*keys, F.explode(F.regexp_extract_all(text, F.lit(CAPITALISED), F.lit(0))).alias("run"))
               .select(*keys, F.explode(F.transform(windows, lambda w: F.regexp_replace(F.array_join(w, " "), POSSESSIVE, ""))).alias("old")))
    found = spelled.withColumn("name", F.lower("old")).join(names, "name").select(
        *keys, F.struct(F.length("old").alias("size"), "old", _in_case_of(F.col("old"), F.col("new")).alias("new")).alias("n"))
    return found.groupBy(*keys).agg(F.sort_array(F.collect_set("n"), asc=False).alias("__names"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected value in ``text`` replaced, and the number of replacements per row.

    Full names that the corpus shows with a title are replaced without one too. Only texts that may hold
    personal data are shuffled; the others pass through where they are read.
    """
    t = F.col(text)
    same_text = [F.xxhash64(t).alias("__text_a"), F.xxhash64(F.lit("b"), t).alias("__text_b")]
    keys = ["__text_a", "__text_b"]
    has = F.coalesce(t.rlike(PATTERN), F.lit(False))
    found = F.regexp_extract_all(t, F.lit(PATTERN), F.lit(0))
    mentions = stored(docs.where(has).select(*same_text, F.posexplode(found).alias("at", "value")).distinct())
    chosen = stored(assign(mentions.select("value").distinct(), key))
    by_text = stored(mentions.join(chosen, "value", "left").groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("surrogate", "value").alias("new")))), lambda m: m["new"]).alias("__new"),
        F.count("surrogate").alias("__n")))
    names = stored(_full_names(chosen))
    keyed = lambda some: docs.where(some).withColumns(dict(zip(keys, same_text)))
    if names.isEmpty():
        joined = keyed(has).join(by_text, keys).withColumn("__names", F.array().cast("array<struct<size:int,old:string,new:string>>"))
    else:
        has = has | F.coalesce(t.rlike(CAPITALISED), F.lit(False))
        untitled = stored(_untitled(keyed(has), t, keys, names))
        joined = keyed(has).join(by_text, keys, "left").join(untitled, keys, "left")
    rest = F.split(t, PATTERN)
    new = F.coalesce("__new", F.array().cast("array<string>"))
    woven = F.array_join(F.flatten(F.zip_with(rest, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")

    def without(done: Column, name: Column) -> Column:
        old = F.concat(F.lit(r"(?<!\p{L})"), name["old"], F.lit(r"(?!-?\p{L})"))
        return F.struct(F.regexp_replace(done["text"], old, name["new"]).alias("text"),
                        (done["n"] + F.regexp_count(done["text"], old)).alias("n"))

    start = F.struct(F.when(F.col("__new").isNull(), t).otherwise(woven).alias("text"), F.coalesce("__n", F.lit(0)).cast("int").alias("n"))
    changed = (joined.withColumn("__done", F.aggregate(F.coalesce("__names", F.array().cast("array<struct<size:int,old:string,new:string>>")), start, without))
               .withColumn("n_replaced", F.col("__done")["n"].cast("long")).withColumn(text, F.col("__done")["text"]))
    columns = [c for c in docs.columns if c != "n_replaced"] + ["n_replaced"]
    return (docs.where(~has).withColumn("n_replaced", F.lit(0).cast("long")).select(*columns)
            .unionByName(changed.select(*columns)))
