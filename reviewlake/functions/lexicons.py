"""Word lists the text analyses use by default. Each is a plain list of the
exact words that analysis has always used, so results stay comparable."""

# Stop words dropped before counting the most common words in all reviews.
TOP_WORDS_STOPWORDS = [
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of",
    "is", "it", "was", "i", "my", "we", "this", "that", "with", "they", "their",
    "have", "had", "has", "be", "are", "were", "as", "not", "so", "if", "by",
    "he", "she", "his", "her", "you", "your", "from", "our", "there", "been",
    "would", "will", "one", "all", "just", "also", "about", "which", "when",
    "up", "out", "do", "did", "its", "get", "got", "more", "very", "no", "can",
    "me", "us", "than", "then", "too", "what", "who", "how", "some", "time",
    "even", "back", "went", "place", "good", "great", "food", "restaurant",
]

# Stop words dropped before comparing words of positive and negative reviews.
SENTIMENT_STOPWORDS = [
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with",
    "is", "was", "it", "i", "my", "we", "they", "this", "that", "be", "are", "have",
    "had", "not", "so", "as", "if", "me", "he", "she", "his", "her", "their", "our",
    "you", "your", "do", "did", "its", "from", "by", "but", "just", "get", "got",
    "all", "no", "can", "more", "also", "very", "been", "one", "out", "up", "there",
    "what", "about", "would", "when", "were", "has", "than", "then", "which", "who",
    "will", "them", "some", "into", "he", "she", "we", "us", "him", "her", "those",
]

# Stop words dropped before pairing neighbouring words of low-star reviews.
BIGRAM_STOPWORDS = [
    "the", "and", "for", "was", "are", "but", "not", "you", "all", "had", "have",
    "this", "that", "with", "they", "she", "him", "her", "his", "our", "out",
    "who", "what", "when", "where", "why", "how", "too", "very", "can", "could",
    "would", "should", "into", "from", "there", "their", "them", "then", "than",
    "get", "got", "just", "about", "because", "been", "being", "did", "didn",
    "don", "does", "doesn", "wasn", "weren", "isn", "aren", "has", "hasn",
    "hadn", "will", "won", "wouldn", "couldn", "shouldn", "one", "two", "three",
    "place", "really", "also",
]

# Word-cloud adjectives.
CLOUD_ADJECTIVES = [
    "good", "great", "bad", "excellent", "terrible", "amazing", "awful", "wonderful",
    "horrible", "fantastic", "poor", "delicious", "fresh", "cold", "hot", "slow", "fast",
    "friendly", "rude", "clean", "dirty", "cheap", "expensive", "nice", "lovely",
    "disgusting", "tasty", "bland", "spicy", "crispy", "soggy", "overpriced", "crowded",
    "quiet", "loud", "cozy", "comfortable", "small", "large", "busy", "empty", "perfect",
    "mediocre", "disappointing", "impressive", "authentic", "average", "decent", "best", "worst",
]

# Word-cloud nouns.
CLOUD_NOUNS = [
    "food", "service", "place", "staff", "restaurant", "order", "time", "menu", "price",
    "chicken", "pizza", "burger", "sushi", "steak", "pasta", "salad", "coffee", "beer",
    "wine", "sauce", "cheese", "bread", "meat", "fish", "rice", "soup", "dessert",
    "waiter", "manager", "owner", "table", "seat", "parking", "location", "atmosphere",
    "experience", "quality", "portion", "flavor", "taste", "value", "wait", "reservation",
]

CLOUD_LEXICON = CLOUD_ADJECTIVES + CLOUD_NOUNS

# Key words whose co-occurrence in a review forms the word-association graph.
ASSOCIATION_KEYWORDS = [
    "food", "service", "price", "staff", "location", "wait",
    "chicken", "pizza", "burger", "coffee", "sushi", "pasta",
]

# Chinese dishes looked for in reviews of the top Chinese businesses.
CHINESE_MENU_ITEMS = [
    "dumpling", "dumplings", "dim sum", "fried rice", "noodles", "wonton", "wontons",
    "pork bun", "bao", "ramen", "pho", "kung pao", "mapo", "hotpot", "hot pot",
    "peking duck", "spring roll", "spring rolls", "egg roll", "egg rolls",
    "lo mein", "chow mein", "bok choy", "tofu", "congee", "scallion pancake",
    "soup dumpling", "xiaolongbao", "char siu", "bbq pork", "sesame chicken",
    "orange chicken", "mongolian beef", "beef broccoli", "sweet sour", "sticky rice",
]

# Stop words dropped from complaint words of low-star reviews at one address.
COMPLAINT_STOPWORDS = [
    "this", "that", "with", "they", "have", "were", "from", "been", "very", "just",
    "there", "their", "would", "when", "what", "your", "than", "then", "them",
    "food", "place", "really", "dont", "didnt", "will", "went", "here", "because",
    "about", "after", "only", "even", "into", "while", "where", "much", "more",
    "some", "over", "again", "back", "like", "made", "make", "came", "which",
    "restaurant",
]

# Words that mark a review as contradicting its stars.
MIXED_POSITIVE_WORDS = [
    "great", "amazing", "excellent", "delicious", "wonderful", "fantastic", "perfect", "best",
]
MIXED_NEGATIVE_WORDS = [
    "bad", "terrible", "awful", "horrible", "disgusting", "worst", "rude", "dirty",
]

# Category substrings of the three food groups compared across weather.
WEATHER_FOOD_GROUPS = {
    "warm": ["Soup", "Hot Pot", "Ramen", "Pho"],
    "comfort": ["Pizza", "Burgers", "Fast Food", "Sandwiches"],
    "outdoor": ["Ice Cream", "Food Trucks", "Salad", "Juice Bars"],
}
