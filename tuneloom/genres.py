"""The built-in genre taxonomy."""

# Maps each of the nine genre families to its catalogue labels.
GENRE_FAMILIES = {
    "pop": (
        "pop",
        "k-pop",
        "j-pop",
        "j-idol",
        "cantopop",
        "mandopop",
        "disney",
        "indie-pop",
        "power-pop",
        "pop-film",
        "synth-pop",
        "synthpop",
        "show-tunes",
    ),
    "rock": (
        "rock",
        "alt-rock",
        "alternative",
        "hard-rock",
        "punk",
        "grunge",
        "emo",
        "metal",
        "heavy-metal",
        "black-metal",
        "death-metal",
        "grindcore",
        "guitar",
        "j-rock",
        "hardcore",
        "indie",
        "industrial",
        "metalcore",
        "psych-rock",
        "punk-rock",
        "rock-n-roll",
        "rockabilly",
    ),
    "electronic": (
        "electronic",
        "electro",
        "edm",
        "dance",
        "club",
        "house",
        "deep-house",
        "chicago-house",
        "detroit-techno",
        "techno",
        "minimal-techno",
        "trance",
        "dubstep",
        "drum-and-bass",
        "breakbeat",
        "hardstyle",
        "garage",
        "idm",
        "disco",
        "j-dance",
        "progressive-house",
        "trip-hop",
    ),
    "ambient_chill": ("ambient", "chill", "sleep", "study", "new-age"),
    "hip_hop_rnb": (
        "hip-hop",
        "hiphop",
        "r-n-b",
        "soul",
        "funk",
        "groove",
        "reggaeton",
    ),
    "acoustic_folk_country": (
        "acoustic",
        "folk",
        "country",
        "bluegrass",
        "honky-tonk",
        "singer-songwriter",
        "songwriter",
    ),
    "jazz_blues_classical": (
        "jazz",
        "blues",
        "classical",
        "opera",
        "piano",
        "instrumental",
    ),
    "latin_world": (
        "latin",
        "latino",
        "salsa",
        "brazil",
        "forro",
        "mpb",
        "pagode",
        "samba",
        "sertanejo",
        "tango",
        "afrobeat",
        "reggae",
        "dancehall",
        "dub",
        "ska",
        "world-music",
        "indian",
        "iranian",
        "malay",
        "spanish",
        "french",
        "german",
        "british",
        "swedish",
        "turkish",
        "international",
    ),
    "mood_context": (
        "happy",
        "sad",
        "party",
        "children",
        "kids",
        "comedy",
        "anime",
        "gospel",
        "goth",
        "romance",
        "old-time-historic",
        "experimental",
    ),
}
