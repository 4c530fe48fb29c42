"""Pack documents into training sequences: ``plan`` bin-packs chunk lengths, and ``sequences`` assigns the chunks."""
