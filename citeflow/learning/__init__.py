"""Machine learning jobs: subject heading suggestion, topic clustering and author disambiguation."""
