"""Digests of long licence texts: (licence id, words, SHA-256 of the canonical form).

A licence has several rows where copies differ: with and without the appendix
on how to apply it, with its copyright line filled in, and with each postal
address that its publisher has had.  ``licenses.known_licenses`` makes such rows
from texts; they must be made anew when the canonical form changes.
"""

LONG_TEXTS = [
    ("Apache-2.0", 1414, "cde7bc24bdbd45dc163ffe3310ac18828bc61ca29d7022e5423fc27c782c807a"),
    ("Apache-2.0", 1419, "46262ed7a2a06fdac885b37f111be9b18bbde572ab1edbd2f416d673551ab967"),
    ("Apache-2.0", 1590, "62c23944e22c7e1579b00eab372c8062d04f03e360aaab08b4030b71d5eac153"),
    ("Apache-2.0", 1596, "cf57df1e41c9e24b6e59c0fef155c5ebf9b89a1614e41ec8e280a942a97785a8"),
    ("Artistic-1.0-Perl", 983, "a55a9164beb84dd64d4dcfe553275d5e0b383534ee4216eed86370e5f5a7cfb8"),
    ("BSD-3-Clause", 214, "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", 1088, "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.2", 3312, "5227da8dcc9f8580958171c0d6055b69caa25ac991b4e471325993fcd241c372"),
    ("GFDL-1.2", 3315, "4bec76f27f2bbbf8f4f9d121d330eb3657cb4297ef50f8ead8668e0f46ba1d78"),
    ("GFDL-1.2", 3315, "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71"),
    ("GFDL-1.3", 3732, "93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6"),
    ("GPL-1.0", 1633, "aac4f0e5533d8b6095ec42faf4199d872369964e6605bdf519ebe365d638e66f"),
    ("GPL-1.0", 1636, "5c47fb5ed4016147baafb020e771d4eb71adefcb6426d6277ea83c2392ad638b"),
    ("GPL-1.0", 1636, "ef8f1937d3963399a1a7df829115c1689ef4c4b026e40405c59408b4c2d4f4df"),
    ("GPL-1.0", 1638, "2047e5409c60cd15c607caff29255405df7e8fb8347a1fb45ef1d75b99c6e456"),
    ("GPL-1.0", 1641, "17e5f9dbc40ec45a0b5fd13baed6cd053a0f3fc4fa17a71e8218a3a56f487c12"),
    ("GPL-1.0", 1641, "2ff62d187f4b86c4c8141ca55213342149784afbac28947615d15cd4a26f90fd"),
    ("GPL-1.0", 2061, "88dfab01add4b1580fd99ba8ae4c245982321504a58b0e5ffd4c37c4c9308507"),
    ("GPL-1.0", 2067, "ef20272b6028d241e86bb3be4a9da9e5d5e5dca1fea05511c5b11a02eacaacac"),
    ("GPL-1.0", 2067, "efd868a36055ab4add714a45bd15a1b1b817c462c241e8303023daae48e868c9"),
    ("GPL-2.0", 2496, "0136535c7f53f55af7292462c9122288c1dd58842b6014ec6a44b9fc2ab64e98"),
    ("GPL-2.0", 2499, "a07b31e413f005893efb82b73c1664077ccbad48a65bc01513dcfdc8af30d965"),
    ("GPL-2.0", 2499, "f32aa5977c868af3fc0b9324b31cbd45ddbb36bd9cad96b6fb6e137b6729de46"),
    ("GPL-2.0", 2501, "e97c63ab54cd2961e307c330a3088f174d3c3861691496e07e63ae1c94e9001b"),
    ("GPL-2.0", 2504, "290f4b78deb619f54b2f7d258e6481a1feb541070ee7955254509e5e58028ac0"),
    ("GPL-2.0", 2504, "6682f0d9a5f2b5772c3fa93592f1011da82ec1b9dc4babcf73f7959ac7614e5b"),
    ("GPL-2.0", 2969, "1df29cadd506d28120d24b870a5d18905738b776f1cb05b98311657d41aaf360"),
    ("GPL-2.0", 2975, "011b5c85db0d38e8f7b51f187f53ca1630eef9ff3e2807c894031ba5deb6f81c"),
    ("GPL-2.0", 2975, "76a6eea9a03c0408554f9c38efcf1d997fa25b29d14cd2cebb5240975831c64a"),
    ("GPL-3.0", 5236, "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191"),
    ("GPL-3.0", 5241, "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636"),
    ("GPL-3.0", 5684, "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68"),
    ("LGPL-2.0", 3857, "cbc927caf696ef44b2fbebe29ffa45a5fccf0a64c78f2b85678a11032ebb3318"),
    ("LGPL-2.0", 3860, "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2"),
    ("LGPL-2.0", 3860, "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1"),
    ("LGPL-2.0", 3862, "d40504a2bf1a1a86ee76e642ced31126577d21774b1ac0a222ce730ec78d7108"),
    ("LGPL-2.0", 3865, "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260"),
    ("LGPL-2.0", 3865, "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b"),
    ("LGPL-2.0", 4194, "feb45efa998ac9d6ca85b1b2b7dfb124a14b1e88f579d2de38fe3a7970ce7380"),
    ("LGPL-2.0", 4200, "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2"),
    ("LGPL-2.0", 4200, "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908"),
    ("LGPL-2.1", 4057, "925c28788af11361f32b5b10dbeb4454be64e8448ed4a7c0926618a5d8a85bfb"),
    ("LGPL-2.1", 4060, "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df"),
    ("LGPL-2.1", 4060, "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421"),
    ("LGPL-2.1", 4062, "3bde1ca18489d8594a2c0c04b5ae1003c1795d1680675f4ef758325e1e1c3169"),
    ("LGPL-2.1", 4065, "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4"),
    ("LGPL-2.1", 4065, "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47"),
    ("LGPL-2.1", 4395, "0de2e3ba00ed5f309ce9d71663e50ea414063f6e46865f2d80d4ad038f268c87"),
    ("LGPL-2.1", 4401, "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-2.1", 4401, "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb"),
    ("LGPL-3.0", 1231, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-1.1", 3760, "fbe9a0b96f52e03cb474f9a7083781399c011279e85b548118563ec96e659354"),
    ("MPL-2.0", 2414, "3dacd2c104719e7227969cbdcc7d581518827199e830b9379627eec0a32f8ab7"),
]
