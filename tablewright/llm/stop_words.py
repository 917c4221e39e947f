"""Common stop words, whose frequency distinguishes prose from lists and noise."""

# Articles, conjunctions, prepositions, pronouns and auxiliaries, by language.
_STOP_WORDS_BY_LANGUAGE = {
    "en": """a about an and are as at be been but by can for from had has have he her his i if in
        is it its not of on or she that the their they this to was we were which will with you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für
        hat ich im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se son sont sur un une vous""",
    "es": """a al como con de del el en es esta este ha la las lo los más no o para pero por que se
        sin son su sus un una y""",
}

STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
