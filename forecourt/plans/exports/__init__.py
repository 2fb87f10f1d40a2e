"""Jobs that read raw CSV: bulk exports, labelled datasets and dealer uploads."""
