"""Word lists of personal names and street addresses, in lower case."""

from __future__ import annotations

GIVEN_NAMES = frozenset("""
aaron abigail adam adrian agnes ahmed aisha alan albert alejandro alex alexander alexandra ali alice alicia alison amanda
amelia amy ana andrea andreas andrew angela anita anna anne annette anthony antoine antonio arthur ashley barbara beatrice
ben benjamin bernard beth betty brandon brenda brian bruno camille carl carla carlos carmen carol caroline catherine cecilia
charles charlotte chloe chris christian christina christine christopher claire clara claudia daniel daniela david deborah
denis dennis diana diego dieter dmitri donald donna dorothy edward eleanor elena elisabeth elizabeth ella ellen emily emma
eric erik esther ethan eva evelyn fatima felix fernando florian francisco frank franz fred gabriel gary georg george gerald
gerhard gloria greg gregory guillaume gustav hannah hans harold harry hassan heather heinrich helen helga henri henry
hugo ian ibrahim ines ingrid irene isabel isabella ivan jack jacob jacqueline jacques james jan jane janet jason javier jean
jeffrey jennifer jeremy jessica jesus jim joan joanna joe johann johannes john jonathan jorge jose joseph joshua juan judith
julia julian julie jürgen karen karl karin katharina katherine kathleen keith kenneth kevin klaus larry laura lauren laurent
leo leon leonard lewis liam linda lisa louis louise lucas lucia lucy luis luise lukas luke magdalena manuel marco margaret
maria marie mario marion mark marta martha martin martina mary mateo matthew matthias maurice max maximilian megan mehmet
melissa michael michel michelle miguel mohamed mohammed monica monika nancy natalie nathan nicholas nicolas nicole nina noah
nora olga oliver olivia omar oscar otto pablo pamela patricia patrick paul paula pedro peter philip philippe pierre priya
rachel rafael rainer ralph raymond rebecca renate richard robert roberto roger roland ronald rosa ruth ryan sabine samantha
samuel sandra sara sarah scott sebastian sergio sharon simon sofia sophia sophie stefan stefanie stephanie stephen steven
susan susanne sylvia teresa theo theresa thomas timothy tobias tom tyler ursula valerie vanessa vera veronica victor victoria
vincent virginia walter werner william wolfgang xavier yusuf yves yvonne zoe andré élise françois hélène jérôme josé rené
álvaro andrés maría raúl sofía björn günter jörg wei ming yuki hiroshi kenji raj anil sanjay""".split())

SURNAMES = frozenset("""
adams ahmed alexander allen alonso alvarez anderson bailey baker barnes bauer becker bell bennett bernard bertrand blanc
bonnet braun brooks brown bryant butler campbell carter castillo castro chavez chen clark coleman collins cook cooper cox
cruz davies davis delgado diaz dominguez dubois dupont durand edwards evans fernandez fischer fisher flores foster fournier
fuchs garcia gibson girard gomez gonzales gonzalez graham gray green griffin gupta gutierrez hall hamilton harris harrison
hartmann hayes henderson hernandez herrera hill hoffmann howard hughes jackson jenkins jimenez johnson jones kaiser kelly
khan kim klein koch krause krüger kumar lambert lange laurent lee lefebvre lehmann leroy lewis li liu lopez maier marshall
martin martinez mason mayer mcdonald medina mendoza mercier meyer miller mitchell moore morales moreau moreno morgan morris
müller murphy murray myers navarro nelson neumann nguyen ortega ortiz owens parker patel patterson perez perkins peterson
petit phillips powell price ramirez ramos reed reyes reynolds richardson richter rivera roberts robertson robinson rodriguez
rogers romero ross roux ruiz russell sanchez sanders schmid schmidt schmitt schneider scholz schröder schubert schulz
schwarz scott silva simmons simpson singh smith stevens stewart sullivan suarez taylor thomas thompson torres tucker turner
vargas vazquez vincent wagner walker wallace wang ward washington watson weber weiss werner white williams wilson wolf wong
wood wright yang young zhang zimmermann garcía gonzález hernández jiménez lópez martínez pérez rodríguez sánchez""".split())

#: Words that make a run of capitalised words a place, a firm or an event.
NOT_PERSONS = frozenset("""
academy airport association avenue award bank bay beach bridge building castle center centre church city club college
company corporation county court day district drive fund foundation gallery gmbh group hall hospital hotel house inc
institute island lake lane limited ltd market memorial mountain museum office park prize river road school square stadium
station street theatre theater tower trust university valley war""".split())

#: Capitalised at the start of a sentence, but no part of a name.
OPENERS = frozenset("""
a after all also an and as at before both but by did do does even for from had has have her his how if in is it its later
like my no not now of on once only or our since so some that the their then there these they this those though to today
tomorrow under until was we were what when where which while who why with yesterday your der die das ein eine und aber als
wenn le la les un une et mais quand el los las una y pero cuando""".split())

#: Street words that stand after the name of a street, before it, and at the end of its one word.
STREETS_AFTER = "street st road rd avenue ave boulevard blvd lane ln drive dr court ct square terrace crescent highway".split()
STREETS_BEFORE = "rue avenue boulevard place chemin impasse allée quai calle avenida paseo plaza carrera via viale piazza".split()
STREETS_WITHIN = "straße strasse str. gasse weg allee platz ufer damm".split()
