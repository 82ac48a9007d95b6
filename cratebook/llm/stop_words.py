"""Lowercase stop words for English, German, French and Spanish."""

# Articles and forms of "to be": frequent in running prose and rare in menus, lists and adverts.
ANCHORS_BY_LANGUAGE = {
    "en": "a an the is are was were be",
    "de": "der die das den dem ein eine ist sind",
    "fr": "le la les un une des est sont",
    "es": "el la los las un una es son",
}

# Prepositions, conjunctions, pronouns and auxiliaries.
_CONNECTIVES_BY_LANGUAGE = {
    "en": "of to in on at by for from with as and or but not it this that have has",
    "de": "in im an auf aus bei mit von zu für und oder als nicht auch sich es sie",
    "fr": "de du à au en dans par pour sur avec et ou que qui ne pas il se ce",
    "es": "de del a al en con por para y o que no se su lo como",
}

LANGUAGES = tuple(ANCHORS_BY_LANGUAGE)
ANCHORS = tuple(sorted(set(" ".join(ANCHORS_BY_LANGUAGE.values()).split())))
STOP_WORDS = tuple(
    sorted({*ANCHORS, *" ".join(_CONNECTIVES_BY_LANGUAGE.values()).split()})
)
