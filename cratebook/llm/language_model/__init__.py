"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) for training and scoring at scale.

Each context word has a Chinese restaurant process whose customers are the tokens that follow it.
Each table contributes one customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word. Tokens are ASCII-lowercased
words plus one end token per document, which also serves as the context of the first word.

``fit`` samples seating arrangements and averages their predictions; ``score`` applies the model.
"""
