"""Models trained on earlier orders and evaluated on later ones."""

from datetime import date

# Orders and reviews before this date are used for training. Those on or after it are scored.
TRAINING_CUTOFF = date(2018, 7, 1)
