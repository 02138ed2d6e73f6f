"""Word lists for detecting personal names, and replacement alphabets for generating surrogates."""

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia
        Patricia Sabine Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Edward François George Hans
        Henry James Javier John José Joseph Juan Jürgen Klaus Lukas Matthew Michael Nicolas Paul Peter Pierre Richard
        Robert Stefan Steven Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that mark the following capitalised word as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Gendered suffixes of Cyrillic and Greek surnames. The suffix is preserved and only the stem is replaced.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η ας α".split()


def _code_points(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each class of lower-case characters. The first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsHebrew}": _code_points("א", "ת"),
    r"\p{IsArabic}": _code_points("ا", "غ"),
    r"\p{IsDevanagari}": _code_points("क", "ह"),
    r"\p{IsHiragana}": _code_points("あ", "ん"),
    r"\p{IsKatakana}": _code_points("ア", "ン"),
    r"\p{IsHan}": _code_points("一", "龥")[::100],
    r"\p{IsHangul}": _code_points("가", "힣")[::56],
    r"\p{L}": "bcdfghjklmnprstvwz",
}
