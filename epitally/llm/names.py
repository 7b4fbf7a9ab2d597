"""Word lists for detecting person names and generating their surrogates."""

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
FAMILY = "family_name"

# Common given names, by script and usual gender.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "Alice Amelia Anna Barbara Carmen Charlotte Claudia Dewi Elizabeth Emily Emma Fatima "
        "Françoise Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Margaret Maria María Marie "
        "Mary Olivia Patricia Sabine Sarah Siti Sophie Susan Ursula"
    ).split(),
    ("LATIN", MALE): (
        "Agus Ahmed Alejandro Andreas Antonio Budi Carlos Charles Daniel David François George "
        "Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Matthew Michael "
        "Muhammad Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Frau Ibu Madame Miss Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    MALE: "Bapak Herr Monsieur Mr Señor Sr Господин Κύριος".split(),
    UNGENDERED: "Dr Mx Prof".split(),
}

# Consonants and vowels used to generate pronounceable names.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρστφ", "αειο"),
}

# Suffixes that mark the gender of a generated given name.
GIVEN_NAME_SUFFIXES = {
    ("LATIN", FEMALE): ("a", "ia", "ina"),
    ("LATIN", MALE): ("o", "us", "an"),
    ("CYRILLIC", FEMALE): ("а", "ия", "ина"),
    ("CYRILLIC", MALE): ("ий", "ей", "ан"),
    ("GREEK", FEMALE): ("α", "η"),
    ("GREEK", MALE): ("ος", "ης"),
}

# Family name suffixes that mark gender and are therefore preserved in surrogates.
FAMILY_NAME_SUFFIXES = (
    "ová ova ska ski ова ева ина ская ов ев ин ский ος ης ας ου".split()
)
