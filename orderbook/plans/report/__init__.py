"""The yearly order report, its components and its delivery."""
