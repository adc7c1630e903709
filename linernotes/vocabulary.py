"""Knowledge graph identifiers and lookup batch sizes."""

# Predicates.
INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
ARTIST_ID = "P1902"
COUNTRY = "P27"
OCCUPATION = "P106"
GENDER = "P21"
GENRE = "P136"
INSTRUMENT = "P1303"
BIRTHPLACE = "P19"
PSEUDONYM = "P742"
BIRTH = "P569"
DEATH = "P570"
LABEL = "label"

# Classes.
HUMAN = "Q5"
ARTIST = "Q483501"

# Language of the labels used in biographies.
ENGLISH = "en"

# Artist ids per lookup in the catalogue and in the graph.
CATALOG_BATCH_SIZE = 49
GRAPH_BATCH_SIZE = 60

# Ages above this limit are treated as invalid.
MAX_PLAUSIBLE_AGE = 120
