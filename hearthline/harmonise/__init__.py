"""Harmonise stored records into person and household tables with consistent column definitions across waves."""
