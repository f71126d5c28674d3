"""Replace personal data and secrets by surrogates that look alike.

Each mention gets a replacement of its own type: the same length and marks,
digits for digits, letters of the same script and case for letters, a first
name of the same gender after a title. Replacements follow from a secret key
and the mention's normal form, so one person or account has one replacement
in the whole corpus. A name is known by its title; its words are then replaced
wherever they stand capitalised in the same text. Surnames and first names have
replacements of their own, so "Mrs Ann Low", "Ann Low" and "Low" stay one person. Should two different mentions get the same replacement,
or one that is a real mention, they are keyed anew until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import settled
from landfall.llm.text_arrays import documents
from landfall.sources.tables import read_table

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Sir"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Lady"
NEUTRAL_TITLES = "Dr|Prof|Doctor|Professor|Mx"
#: Offices that follow a title in place of a name.
OFFICES = "President|Speaker|Chairman|Chairwoman|Chair|Mayor|Minister|Secretary|Ambassador|Justice"
MALE_NAMES = ("Adam", "Boris", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karim", "Leon", "Marco", "Noah", "Oscar", "Paul")
FEMALE_NAMES = ("Alma", "Berta", "Clara", "Diana", "Elena", "Frida", "Greta", "Helga", "Irene", "Julia", "Karla", "Laura", "Maria", "Nora", "Olga", "Paula")
NEUTRAL_NAMES = ("Alex", "Andrea", "Charlie", "Dominique", "Jamie", "Jordan", "Kim", "Lou", "Morgan", "Nicola", "Noor", "Robin", "Sam", "Sascha", "Taylor", "Toni")
#: First names by the gender that a title tells.
FIRST_NAMES = {"male": MALE_NAMES, "female": FEMALE_NAMES, "neutral": NEUTRAL_NAMES}

TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{NEUTRAL_TITLES})\.? (?!(?:{OFFICES})\b)"
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:[-'’]\p{Lu}\p{L}+)*"
#: Capitalised words in a row, where names without a title may stand.
CAPITALISED = rf"(?<![\p{{L}}0-9]){NAME_WORD}(?: {NAME_WORD})*"

#: What counts as a mention, by type. The first that fits at a place is taken.
MENTIONS = {
    "email": r"[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+",
    "secret": r"(?<=[=:])(?<=(?i:password|passwd|secret)[=:])[^\s,;]{6,}",
    "key": r"\bAKIA[0-9A-Z]{16}\b|\b(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}\b",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "long address": r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}(?![0-9A-Za-z:])",
    "phone": (
        r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![0-9])|(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
        r"|0[0-9](?:[ .-][0-9]{2}){4}(?![0-9])|0[0-9]{1,4}[ /-][0-9]{5,8}(?![0-9])"
    ),
    "number": r"(?<![0-9\p{L}])[0-9](?:[ -]?[0-9]){12,18}(?![0-9\p{L}])|\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "name": rf"\b{TITLE}(?:\p{{Lu}}\. )*{NAME_WORD}(?: (?:\p{{Lu}}\. )*{NAME_WORD})*",
}
#: A mention starts where a word could, which rules out most places at once.
PATTERN = r"(?<![\p{L}0-9])(?:" + "|".join(MENTIONS.values()) + ")"

#: What the sixteen digits of a digest become in made-up names, and how these end by gender.
SCRIPTS = {
    "Cyrillic": ("аеиоулмнрсбвгдкт", {"female": "а", "male": "н", "neutral": "е"}),
    "Greek": ("αειουλμνρσβγδκπτ", {"female": "α", "male": "ν", "neutral": "ε"}),
    "Latin": ("aeioulmnrsabcdef", {"female": "a", "male": "n", "neutral": "e"}),
}

ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшэюя",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def kind_of(mention: str) -> str:
    """SQL for the type of a mention."""
    tests = " ".join(
        f"when {mention} rlike {quoted('^(?:' + p + ')$')} then '{kind}'"
        for kind, p in MENTIONS.items()
        if kind != "secret"
    )
    return f"case {tests} else 'secret' end"


def replacement(mention: str, digest: str) -> str:
    """SQL for the surrogate of ``mention``, whose looks it keeps, from a hex ``digest``."""
    byte = lambda at: f"cast(conv(substring({digest}, 2 * (({at}) % 31) + 1, 2), 16, 10) as int)"
    # The digest's bytes go to letters and digits only, so other marks may differ between mentions.
    rank = rf"length(regexp_replace(substring({mention}, 1, i), '[^\\p{{L}}\\p{{N}}]', ''))"
    letters = " ".join(
        f"when instr('{a}', c) > 0 then substring('{a}', {byte('k')} % {'6' if a[0] in 'aA' else len(a)} + 1, 1)"
        if a[0] in "aA"
        else f"when instr('{a}', c) > 0 then substring('{a}', {byte('k')} % {len(a)} + 1, 1)"
        for a in ALPHABETS
    )
    wide = letters.replace("% 6 + 1", "% 26 + 1")
    spell = lambda cases: (
        f"array_join(transform(transform(sequence(1, length({mention})), i -> struct(substring({mention}, i, 1) as c, {rank} as k, i as i)),"
        f" x -> {cases}), '')"
    )
    char = lambda cases, keep="false": spell(
        f"case when {keep} then x.c when x.c between '0' and '9' then cast({byte('x.k')} % 10 as string) "
        + cases.replace(", c)", ", x.c)").replace("((k)", "((x.k)")
        + " when x.c rlike '[\\\\p{L}]' then substring('abcdefghijklmnopqrstuvwxyz', " + byte("x.k") + " % 26 + 1, 1) else x.c end"
    )
    octets = f"concat_ws('.', {', '.join(f'1 + {byte(i)} % 254' for i in range(4))})"
    in_script = lambda made: "case " + " ".join(
        f"when {mention} rlike {quoted(f'[{chr(92)}p{{Is{script}}}]')} then {made(*SCRIPTS[script])}" for script in SCRIPTS
    ) + f" else {made(*SCRIPTS['Latin'])} end"
    spelled = lambda letters, size: f"translate(substring({digest}, 1, {size}), '0123456789abcdef', '{letters}')"
    surname = in_script(lambda letters, _: f"initcap({spelled(letters, 10)})")

    def first_name(gender: str) -> str:
        """One of the common names, or a made-up one if that is taken or in another script."""
        names = f"array_remove(array({', '.join(map(quoted, FIRST_NAMES[gender]))}), initcap({mention}))"
        known = f"element_at({names}, {byte('0')} % size({names}) + 1)"
        made = in_script(lambda letters, ends: f"concat(initcap({spelled(letters, 8)}), '{ends[gender]}')")
        common = f"attempt = 0 and {mention} rlike {quoted(r'^[{}IsLatin{}]'.format(chr(92) + 'p{', '}'))}"
        return f"when '{gender}' then if({common}, {known}, {made})"

    return (
        f"case kind when 'address' then {octets} when 'name' then {surname} {' '.join(map(first_name, FIRST_NAMES))}"
        f" when 'long address' then {char(letters)} when 'key' then {char(letters, 'x.i <= 4 and ' + mention + ' like ' + quoted('AKIA%'))}"
        f" when 'phone' then {char(wide, 'x.i = 2 and ' + mention + ' like ' + quoted('+%'))}"
        f" when 'email' then {char(wide, f'x.i > length({mention}) - locate({quoted(chr(46))}, reverse({mention}))')}"
        f" else {char(wide)} end"
    )


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (which mention of the text), ``mention``, ``kind`` and its ``normal`` form."""
    found = documents(docs).select("doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(PATTERN), 0)).alias("at", "mention"))
    bare = F.when(F.col("kind") == "name", F.substring_index("mention", " ", -1)).otherwise(F.col("mention"))
    normal = F.when(F.col("kind").isin("email", "address", "long address", "secret"), F.lower(bare)).otherwise(
        F.lower(F.regexp_replace(bare, r"[^\p{L}\p{N}]", ""))
    )
    return found.withColumn("kind", F.expr(kind_of("mention"))).withColumn("normal", normal)


def first_names(found: DataFrame) -> DataFrame:
    """The first names of titled mentions as mentions of their own, by gender; ``place`` is theirs in the name."""
    names = found.where("kind = 'name'").withColumn("words", F.expr(f"split(regexp_replace(mention, {quoted('^' + TITLE)}, ''), ' ')"))
    titled = lambda titles: F.col("mention").rlike(f"^(?:{titles})[. ]")
    gender = F.when(titled(FEMALE_TITLES), "female").when(titled(MALE_TITLES), "male").otherwise("neutral")
    firsts = names.select("doc_id", "at", gender.alias("kind"), F.posexplode(F.expr("slice(words, 1, size(words) - 1)")).alias("place", "mention"))
    return firsts.withColumn("normal", F.lower("mention"))


def digest(key: str) -> str:
    return f"sha2(concat_ws('|', {quoted(key)}, kind, normal, attempt), 256)"


def distinct_attempts(found: DataFrame, key: str) -> DataFrame:
    """``kind``, ``normal`` and ``attempt`` of the mentions whose first surrogate was taken."""
    known = settled(found.groupBy("kind", "normal").agg(F.min("mention").alias("mention"), F.lit(0).alias("attempt")))
    squeezed = lambda text: F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))
    while True:
        tried = known.withColumn("surrogate", squeezed(F.expr(replacement("mention", digest(key)))))
        first = tried.groupBy("kind", "surrogate").agg(F.min("normal").alias("owner"), F.count("*").alias("n"))
        taken = tried.join(first.where("n > 1"), ["kind", "surrogate"]).where("normal <> owner")
        real = F.when(F.col("kind") == "name", F.col("normal")).otherwise(squeezed(F.col("mention")))
        # First names are few, and the real ones are replaced themselves.
        real = known.where(~F.col("kind").isin(*FIRST_NAMES)).select("kind", real.alias("surrogate")).distinct()
        again = taken.select("kind", "normal").union(tried.join(real, ["kind", "surrogate"], "left_semi").select("kind", "normal"))
        again = settled(again.distinct().withColumn("more", F.lit(1)))
        if again.isEmpty():
            return known.where("attempt > 0").select("kind", "normal", "attempt")
        known = settled(
            known.join(again, ["kind", "normal"], "left")
            .withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))
            .drop("more")
        )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``n_mentions`` and ``text`` with a surrogate for every mention.

    Texts without mentions stay as they are; null texts become empty. Rows
    that repeat a ``doc_id`` should repeat its text.
    """
    found = settled(mentions(docs))
    columns = ["doc_id", "at", "kind", "mention", "normal"]
    firsts = first_names(found)
    # Initials stand for many names, so only whole words are kept apart.
    attempts = settled(distinct_attempts(found.select(columns).union(firsts.where("mention not like '%.'").select(columns)), key))

    def replaced(rows: DataFrame) -> DataFrame:
        rows = rows.join(attempts, ["kind", "normal"], "left").withColumn("attempt", F.coalesce("attempt", F.lit(0)))
        return rows.withColumn("surrogate", F.expr(replacement("mention", digest(key))))

    new = F.when(F.col("mention").endswith("."), F.concat(F.substring("surrogate", 1, 1), F.lit("."))).otherwise(F.col("surrogate"))
    word = F.struct("place", F.col("normal").alias("word"), F.lit(True).alias("first"), new.alias("new"))
    firsts = replaced(firsts).groupBy("doc_id", "at").agg(F.array_sort(F.collect_set(word)).alias("firsts"))
    keyed = replaced(found).dropDuplicates(["doc_id", "at"]).join(firsts, ["doc_id", "at"], "left")
    surname = "array(struct(lower(substring_index(mention, ' ', -1)) as word, false as first, surrogate as new))"
    before = "transform(coalesce(firsts, array()), x -> struct(x.word as word, x.first as first, x.new as new))"
    keyed = keyed.withColumn("names", F.expr(f"if(kind = 'name', concat({before}, {surname}), null)"))
    named = f"concat(regexp_extract(mention, {quoted('^' + TITLE)}, 0), array_join(names.new, ' '))"
    keyed = keyed.withColumn("surrogate", F.expr(f"if(kind = 'name', {named}, surrogate)"))
    lists = keyed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("names"),
    )
    # A word that is both a surname and a first name counts as the surname, which comes first.
    one_each = "filter(names, (x, i) -> x.word not like '%.' and (i = 0 or x.word <> names[i - 1].word))"
    lists = lists.withColumn("names", F.expr(f"map_from_entries(transform({one_each}, x -> struct(x.word, x.new)))"))

    parts, runs = f"split(text, {quoted(PATTERN)}, -1)", f"regexp_extract_all(part, {quoted(CAPITALISED)}, 0)"
    renamed = "array_join(transform(split(run, ' '), w -> coalesce(try_element_at(names, lower(w)), w)), ' ')"
    part = (
        f"if(size(names) = 0, part, array_join(zip_with(split(part, {quoted(CAPITALISED)}, -1), {runs},"
        f" (gap, run) -> concat(gap, coalesce({renamed}, ''))), ''))"
    )
    rebuilt = F.expr(f"array_join(transform({parts}, (part, i) -> concat({part}, coalesce(get(found, i).surrogate, ''))), '')")
    known = f"size(filter({runs}, run -> exists(split(run, ' '), w -> map_contains_key(names, lower(w)))))"
    untitled = F.expr(f"if(size(names) = 0, 0, aggregate({parts}, 0, (n, part) -> n + {known}))")
    return documents(docs).join(lists, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("found").isNull(), 0).otherwise(F.size("found") + untitled).alias("n_mentions"),
        F.when(F.col("found").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
    )


def private_documents(spark: SparkSession, folder: str, key: str = "landfall") -> DataFrame:
    """Every text of ``documents`` with surrogates; give a secret ``key`` of your own."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)
