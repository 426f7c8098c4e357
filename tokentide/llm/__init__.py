"""Text corpus preprocessing for language model training. The rest of Tokentide does not depend on this package."""
