"""Lowercase stop words for English, French, German and Spanish."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las los no para por que se su un una y",
}

STOP_WORDS = sorted(
    {word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
)
