"""Terms that mark unwanted URLs, by subject, in English, German, French and Spanish.

A strict term rejects a URL alone: hardly any other page has it in its address.
A soft one also stands in addresses of harmless pages, so it needs another soft
term of its subject. Commas separate the terms, slashes the forms of one term,
which count once. Words of a phrase may be joined in a URL, or have a hyphen or
an underscore between them.
"""

from __future__ import annotations

from typing import NamedTuple

STRICT = {
    "adult": """
        porn, porno, pornos, pornography, pornographic, pornographie, pornografie, pornografia, pornofilm, pornofilme, freeporn, gayporn,
        xxx, xxxx, hentai, escort girl, escort girls, escort service, escort services, call girls, milf, milfs, blowjob, blowjobs, handjob, gangbang, bukkake,
        creampie, cumshot, cumshots, deepthroat, upskirt, camgirl, camgirls, sexcam, sexcams, sex cam, sex cams, livesex, live sex, sexchat,
        sex chat, sexfilm, sexfilme, sextreffen, sexkontakte, sexvideo, sexvideos, sex video, sex videos, sextape, sex tape, telefonsex, ficken,
        gefickt, fickfilme, titten, fotzen, nutten, huren, plan cul, plans cul, salope, salopes, partouze, partouzes, femmes nues, filles nues,
        sexe gratuit, putas, follar, follando, mamadas, culonas, chicas desnudas, mujeres desnudas, sexo gratis, videos porno, pornhub, xvideos,
        xhamster, youporn, redtube, xnxx, brazzers, chaturbate, livejasmin, stripchat, bongacams, spankbang, eporner""",
    "gambling": """
        casino, casinos, gambling, onlinecasino, online casinos, casinos online, casinoonline, best casinos, casinobonus, casinospiele, betting,
        sportsbook, sportsbooks, sports betting, bookmaker, bookmakers, slot machine, slot machines, online slots, online poker,
        sportwetten, wettanbieter, wettbonus, wettbuero, glücksspiel, gluecksspiel, glucksspiel, glücksspiele, gluecksspiele, spielautomaten,
        spielothek, paris sportif, paris sportifs, machine a sous, machines a sous, jeux d argent, jeux argent, casinos en ligne, poker en ligne,
        apuestas, apuestas deportivas, casas de apuestas, juegos de azar, tragamonedas, tragaperras, casinos en linea, bet365, betway, bwin,
        unibet, 1xbet, betfair, pokerstars, partypoker""",
    "drugs": """
        viagra, cialis, levitra, kamagra, phentermine, canadian pharmacy, no prescription, without prescription, buy weed, buy cannabis,
        buy marijuana, buy cocaine, buy mdma, buy lsd, buy steroids, buy xanax, buy tramadol, buy oxycodone, potenzmittel, viagra kaufen,
        drogen kaufen, cannabis kaufen, kokain kaufen, steroide kaufen, anabolika kaufen, acheter cannabis, acheter cocaine, acheter steroides,
        acheter du cannabis, comprar marihuana, comprar cocaina, comprar esteroides""",
    "fraud": """
        link farm, link farms, get rich quick, make money fast, easy money, payday loan, payday loans,
        bitcoin doubler, hyip, carding, fullz, cvv shop, fake id, fake ids, fake passport, fake passports, counterfeit money, replica watches,
        replica rolex, fake rolex, buy followers, buy likes, buy backlinks, schnell reich werden, schnell geld verdienen, kredit ohne schufa,
        falschgeld kaufen, führerschein kaufen, fuehrerschein kaufen, follower kaufen, argent facile, devenir riche, faux billets, faux papiers,
        acheter followers, acheter des abonnes, dinero facil, ganar dinero rapido, hacerse rico, billetes falsos, comprar seguidores""",
    "piracy": """
        warez, keygen, keygens, crackz, serialz, nulled, cracked software, cracked games, mod apk, apk mod, free full movie, free full movies,
        piratebay, the pirate bay, 1337x, rarbg, kickasstorrents, putlocker, 123movies, fmovies, gomovies, raubkopie, raubkopien, kinox,
        movie4k, filme kostenlos, film streaming gratuit, films streaming gratuit, film complet gratuit, zone telechargement, cpasbien, torrent9,
        yggtorrent, peliculas gratis, peliculas online gratis, descargar peliculas, cuevana, pelisplus, repelis, mejortorrent, elitetorrent""",
}
SOFT = {
    "adult": """
        adult/adulte/adultes/adultos, sex/sexy/sexe/sexo, nude/nudes/nue/nues, naked, nackt/nackte, desnuda/desnudas,
        erotic/erotica/erotik/erotique/erotico, fetish/fetisch, bdsm, bondage, hardcore, nsfw, boobs, tits/tetas, busty, escort/escorts,
        hookup/hookups, swinger/swingers, striptease/stripper/strippers, bordell/bordel, libertin, onlyfans""",
    "gambling": """
        bet/bets, bonus, win, poker, slot/slots, jackpot/jackpots, roulette/ruleta, blackjack, baccarat, bingo, keno, lotto,
        lottery/lotterie/loterie/loteria, wager/wagers, odds, wette/wetten, apuesta""",
    "drugs": """
        pharmacy/pharmacie/farmacia/apotheke, pills/pillen/pilules/pastillas, rezeptfrei/ohne rezept, sans ordonnance, sin receta,
        steroids/steroide/steroides/esteroides, anabolika, weed, marijuana/marihuana, cannabis, cocaine/kokain/cocaina, mdma, xanax, tramadol,
        oxycodone, sildenafil, tadalafil""",
    "fraud": """
        loan/loans/kredite/prestamos, replica/replicas, spam, scam/scams, giveaway/giveaways, sweepstakes, gewinnspiel/gewinnspiele, cvv""",
    "advertising": """
        ads/adclick/adclicks, banner/banners, track/tracker/trackers/tracking, popup/popups/popunder/popunders, affiliate/affiliates,
        adserver/adservers, clickbait""",
    "piracy": "crack/cracks/cracked, torrent/torrents, activator, raubkopiert, pirate/pirated/piratear",
}


class Term(NamedTuple):
    """What a spelling stands for. All spellings and forms of a term have the same ``name``."""

    subject: str
    name: str
    weight: float


def spellings(terms: dict[str, str], weight: float) -> dict[str, Term]:
    found = {}
    for subject, listed in terms.items():
        for term in " ".join(listed.split()).split(","):
            forms = [form.strip() for form in term.split("/")]
            for form in forms:
                for between in ("-", "_", ""):
                    found[form.replace(" ", between)] = Term(subject, forms[0], weight)
    return found


#: A URL is rejected if the terms of one subject weigh 1 or more.
VOCABULARY = spellings(SOFT, 0.5) | spellings(STRICT, 1.0)
